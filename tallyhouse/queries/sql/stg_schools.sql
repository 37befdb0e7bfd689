SELECT * EXCLUDE (_ingested_at) FROM schools
