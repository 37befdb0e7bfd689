SELECT * EXCLUDE (_ingested_at) FROM app_events
