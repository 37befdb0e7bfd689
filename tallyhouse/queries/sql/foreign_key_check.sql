WITH keys(child_table, child_column, parent_table, ids) AS (
    SELECT 'app_users', 'school_id', 'schools', list(school_id) FROM app_users
    UNION ALL SELECT 'purchases', 'product_id', 'products', list(product_id) FROM purchases
    UNION ALL SELECT 'purchases', 'user_id', 'app_users', list(user_id) FROM purchases
    UNION ALL SELECT 'referrals', 'referrer_user_id', 'app_users', list(referrer_user_id) FROM referrals
    UNION ALL SELECT 'referrals', 'referred_user_id', 'app_users', list(referred_user_id) FROM referrals
    UNION ALL SELECT 'app_events', 'user_id', 'app_users', list(user_id) FROM app_events
    UNION ALL SELECT 'app_events', 'referral_id', 'referrals', list(referral_id) FROM app_events
), pointers AS (
    SELECT * EXCLUDE (ids), unnest(ifnull(ids, [NULL])) AS id FROM keys
), targets(parent_table, id, found) AS (
    SELECT 'schools', school_id, true FROM schools
    UNION SELECT 'products', product_id, true FROM products
    UNION SELECT 'app_users', user_id, true FROM app_users
    UNION SELECT 'referrals', referral_id, true FROM referrals
)
SELECT child_table, child_column, parent_table, count(id) AS checked_rows,
       count(id) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NULL) AS orphan_values,
       if(orphan_rows = 0, 'pass', 'fail') AS status
FROM pointers LEFT JOIN targets USING (parent_table, id)
GROUP BY child_table, child_column, parent_table
