SELECT table_name AS relation, if(table_name LIKE 'raw.%', 'raw', 'marts') AS layer, 'table' AS kind,
       cnt AS row_count
FROM ${table_row_counts}
UNION ALL
SELECT 'stg_' || table_name, 'staging', 'view', row_count FROM ${table_freshness}
