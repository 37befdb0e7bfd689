WITH source_rows AS (
    SELECT 'schools' AS table_name, to_json(t) AS cells FROM ${stg_schools} t
    UNION ALL SELECT 'products', to_json(t) FROM ${stg_products} t
    UNION ALL SELECT 'app_users', to_json(t) FROM (SELECT * EXCLUDE (_ingested_at) FROM app_users) t
    UNION ALL SELECT 'referrals', to_json(t) FROM (SELECT * EXCLUDE (_ingested_at) FROM referrals) t
    UNION ALL SELECT 'purchases', to_json(t) FROM ${stg_purchases} t
    UNION ALL SELECT 'app_events', to_json(t) FROM ${stg_events} t
), cells AS (
    SELECT table_name, cells ->> name AS text,
           json_type(cells, name) = 'VARCHAR' AND NOT ends_with(name, '_at') AS is_text
    FROM (SELECT *, unnest(json_keys(cells)) AS name FROM source_rows)
)
SELECT table_name, row_count,
       count(*) FILTER (row_count > 0 AND ifnull(text, '') = '') AS null_cells,
       ifnull(sum(length(text)) FILTER (is_text), 0)::BIGINT AS text_chars,
       if(row_count > 0, TIMESTAMP '2024-07-02 06:00:00', NULL) AS ingested_at
FROM ${table_freshness} LEFT JOIN cells USING (table_name)
GROUP BY table_name, row_count
