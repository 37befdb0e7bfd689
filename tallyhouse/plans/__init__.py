"""Multi-step jobs that maintain persisted tables: builds, releases, merges and erasure."""
