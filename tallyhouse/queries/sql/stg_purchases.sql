SELECT * EXCLUDE (_ingested_at) FROM purchases
