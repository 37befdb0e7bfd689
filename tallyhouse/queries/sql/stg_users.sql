SELECT * EXCLUDE (_ingested_at) REPLACE (lower(email) AS email) FROM app_users
