SELECT 'schools' AS table_name, '_ingested_at' AS freshness_field,
       max(_ingested_at) AS max_freshness_ts, count(*) AS row_count
FROM schools
UNION ALL SELECT 'products', '_ingested_at', max(_ingested_at), count(*) FROM products
UNION ALL SELECT 'app_users', '_ingested_at', max(_ingested_at), count(*) FROM app_users
UNION ALL SELECT 'referrals', '_ingested_at', max(_ingested_at), count(*) FROM referrals
UNION ALL SELECT 'purchases', '_ingested_at', max(_ingested_at), count(*) FROM purchases
UNION ALL SELECT 'app_events', '_ingested_at', max(_ingested_at), count(*) FROM app_events
