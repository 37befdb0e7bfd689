WITH ids(table_name, column_name, record_id) AS (
    SELECT 'schools', 'school_id', school_id FROM schools
    UNION ALL SELECT 'products', 'product_id', product_id FROM products
    UNION ALL SELECT 'app_users', 'user_id', user_id FROM app_users
    UNION ALL SELECT 'referrals', 'referral_id', referral_id FROM referrals
    UNION ALL SELECT 'purchases', 'purchase_id', purchase_id FROM purchases
    UNION ALL SELECT 'app_events', 'event_id', event_id FROM app_events
), gaps AS (
    SELECT * FROM ids WHERE record_id IS NULL
    UNION ALL SELECT 'app_users', 'school_id', user_id FROM app_users WHERE school_id IS NULL
    UNION ALL SELECT 'referrals', 'referrer_user_id', referral_id FROM referrals WHERE referrer_user_id IS NULL
    UNION ALL SELECT 'purchases', 'user_id', purchase_id FROM purchases WHERE user_id IS NULL
    UNION ALL SELECT 'purchases', 'product_id', purchase_id FROM purchases WHERE product_id IS NULL
    UNION ALL SELECT 'app_events', 'user_id', event_id FROM app_events WHERE user_id IS NULL
)
SELECT table_name, 'unique' AS check_type, column_name, record_id, count(record_id) AS n_records
FROM ids GROUP BY ALL HAVING n_records > 1
UNION ALL
SELECT table_name, 'not_null', column_name, record_id, count(*) FROM gaps GROUP BY ALL
