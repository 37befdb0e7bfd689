WITH counted AS MATERIALIZED (
    SELECT *, CASE WHEN _ingested_at < '2024-06-01' THEN 1 WHEN _ingested_at < '2024-06-24' THEN 2 ELSE 3 END AS load_no
    FROM app_events
    WHERE load_no = 1 OR event_at >= if(load_no = 2, TIMESTAMP '2024-05-25', TIMESTAMP '2024-06-17')
), ledgers AS (
    (WITH app_events AS (FROM counted WHERE load_no = 1) SELECT *, 1 AS after_load FROM ${fct_rewards})
    UNION ALL (WITH app_events AS (FROM counted WHERE load_no <= 2) SELECT *, 2 FROM ${fct_rewards})
    UNION ALL (WITH app_events AS (FROM counted) SELECT *, 3 FROM ${fct_rewards})
)
SELECT * EXCLUDE (after_load), min(after_load) AS changed_in
FROM ledgers
GROUP BY ALL
HAVING max(after_load) = 3
