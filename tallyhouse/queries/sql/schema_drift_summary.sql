SELECT run_id, prev_run_id, table_name,
       count(*) FILTER (change = 'added') AS added,
       count(*) FILTER (change = 'removed') AS removed,
       count(*) FILTER (change = 'changed') AS changed
FROM ${schema_drift}
GROUP BY ALL
