WITH results AS (SELECT run_id, entry ->> 'status' AS status FROM ${result_entries}), totals AS (
    SELECT run_id, count(*) AS total,
           count(*) FILTER (status IN ('pass', 'success')) AS passed,
           count(*) FILTER (status = 'warn') AS warned,
           count(*) FILTER (status IN ('fail', 'error')) AS failed
    FROM results GROUP BY ALL
)
SELECT * FROM (SELECT run_id, status, count(*) AS cnt FROM results GROUP BY ALL) JOIN totals USING (run_id)
