-- Every value of every relation as text.
WITH relation_rows AS (
    SELECT ['raw.schools'] AS relations, to_json(t) AS cells FROM schools t
    UNION ALL SELECT ['raw.products'], to_json(t) FROM products t
    UNION ALL SELECT ['raw.app_users'], to_json(t) FROM app_users t
    UNION ALL SELECT ['raw.referrals'], to_json(t) FROM referrals t
    UNION ALL SELECT ['raw.purchases'], to_json(t) FROM purchases t
    UNION ALL SELECT ['raw.app_events'], to_json(t) FROM app_events t
    UNION ALL SELECT ['stg_schools', 'dim_school'], to_json(t) FROM ${stg_schools} t
    UNION ALL SELECT ['stg_products', 'dim_product'], to_json(t) FROM ${stg_products} t
    UNION ALL SELECT ['stg_app_users'], to_json(t) FROM ${stg_users} t
    UNION ALL SELECT ['stg_referrals'], to_json(t) FROM ${stg_referrals} t
    UNION ALL SELECT ['stg_purchases'], to_json(t) FROM ${stg_purchases} t
    UNION ALL SELECT ['stg_app_events'], to_json(t) FROM ${stg_events} t
    UNION ALL SELECT ['dim_user'], to_json(t) FROM ${dim_user} t
    UNION ALL SELECT ['fct_purchase'], to_json(t) FROM ${fct_purchase} t
    UNION ALL SELECT ['fct_referral'], to_json(t) FROM ${fct_referral} t
    UNION ALL SELECT ['fct_rewards'], to_json(t) FROM ${fct_rewards} t
)
SELECT unnest(relations) AS relation, cell.key AS column_name, cell.value AS text
FROM (SELECT relations, unnest(map_entries(from_json(cells, '"MAP(VARCHAR, VARCHAR)"'))) AS cell FROM relation_rows)
