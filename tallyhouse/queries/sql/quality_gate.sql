WITH keys(relation, column_name) AS (
    VALUES ('stg_schools', 'school_id'), ('stg_products', 'product_id'), ('stg_app_users', 'user_id'),
           ('stg_referrals', 'referral_id'), ('stg_purchases', 'purchase_id'), ('stg_app_events', 'event_id'),
           ('dim_school', 'school_id'), ('dim_product', 'product_id'), ('dim_user', 'user_id'),
           ('fct_purchase', 'purchase_id'), ('fct_referral', 'referral_id'), ('fct_rewards', 'reward_id')
), required(relation, column_name) AS (
    VALUES ('stg_app_users', 'school_id'), ('stg_referrals', 'referrer_user_id'), ('stg_purchases', 'user_id'),
           ('stg_purchases', 'product_id'), ('stg_app_events', 'user_id')
), checks AS (
    SELECT relation, unnest(['not_null', 'unique']) AS check_type, column_name FROM keys
    UNION ALL
    SELECT relation, 'not_null', column_name FROM required
), counted AS (
    SELECT checks.*, ifnull(failures, 0) AS failures
    FROM checks LEFT JOIN ${column_failures} USING (relation, check_type, column_name)
    UNION ALL
    SELECT 'stg_app_events', 'in_window', 'event_at', failures FROM ${events_window_check}
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM counted
