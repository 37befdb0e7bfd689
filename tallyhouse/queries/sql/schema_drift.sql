WITH captured AS (
    SELECT run_id FROM ${readable_artifacts} WHERE kind = 'schema' AND len(json_keys(document)) > 0
), pairs AS (
    SELECT * FROM (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run_id
                   FROM run_artifacts WHERE kind = 'manifest')
    WHERE run_id IN (FROM captured) AND prev_run_id IN (FROM captured)
), entries AS (
    SELECT run_id AS seen_in, schema_name || '.' || table_name AS table_name, column_name, data_type, nullable,
           ordinal = max(ordinal) OVER (PARTITION BY run_id, schema_name, table_name, column_name) AS is_last
    FROM ${schema_history}
), earlier AS (
    SELECT * EXCLUDE (seen_in) FROM pairs JOIN entries ON seen_in = prev_run_id
), later AS (
    SELECT * EXCLUDE (seen_in) FROM pairs JOIN entries ON seen_in = run_id
)
SELECT a.run_id, a.prev_run_id, a.table_name, 'changed' AS change, a.column_name,
       a.data_type AS old_type, a.nullable AS old_nullable, b.data_type AS new_type, b.nullable AS new_nullable
FROM earlier a
JOIN later b ON a.run_id = b.run_id AND a.table_name = b.table_name AND a.column_name IS NOT DISTINCT FROM b.column_name
WHERE a.is_last AND b.is_last AND (a.data_type, a.nullable) IS DISTINCT FROM (b.data_type, b.nullable)
UNION ALL
SELECT run_id, prev_run_id, table_name, 'added', column_name, NULL, NULL, data_type, nullable
FROM (SELECT * EXCLUDE (is_last) FROM later EXCEPT SELECT * EXCLUDE (is_last) FROM earlier)
UNION ALL
SELECT run_id, prev_run_id, table_name, 'removed', column_name, data_type, nullable, NULL, NULL
FROM (SELECT * EXCLUDE (is_last) FROM earlier EXCEPT SELECT * EXCLUDE (is_last) FROM later)
