SELECT 'raw.' || table_name AS table_name, row_count AS cnt FROM ${table_freshness}
UNION ALL SELECT 'dim_school', count(*) FROM schools
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_user', count(*) FROM app_users
UNION ALL SELECT 'fct_purchase', count(*) FROM purchases
UNION ALL SELECT 'fct_referral', count(*) FROM referrals
UNION ALL SELECT 'fct_rewards', count(*) FROM ${fct_rewards}
