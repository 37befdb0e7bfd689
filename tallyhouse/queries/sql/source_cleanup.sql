WITH counts(table_name, ids, kept) AS (
    SELECT 'schools', count(*), count(*) FROM schools
    UNION ALL SELECT 'products', count(*), count(*) FROM products
    UNION ALL SELECT 'app_users', count(*), count(school_id) FROM app_users
    UNION ALL SELECT 'referrals', count(*), count(referrer_user_id) FROM ${newest_referrals}
    UNION ALL SELECT 'purchases', count(*), count(user_id) FILTER (product_id IS NOT NULL) FROM ${newest_purchases}
    UNION ALL SELECT 'app_events', count(DISTINCT event_id), (SELECT count(*) FROM ${kept_events}) FROM app_events
)
SELECT table_name, row_count AS rows_in, row_count - ids AS superseded, ids - kept AS quarantined, kept
FROM counts JOIN ${table_freshness} USING (table_name)
