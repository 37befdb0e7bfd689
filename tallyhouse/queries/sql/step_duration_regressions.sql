SELECT run_id, step_no, step_name, step_seconds,
       if(count(*) OVER recent >= 5, median(step_seconds) OVER recent, NULL) AS baseline_seconds,
       (step_seconds > 2 * baseline_seconds) IS TRUE AS is_regression
FROM ${run_history}
WHERE step_name IS NOT NULL AND step_seconds IS NOT NULL AND return_code = 0
WINDOW recent AS (PARTITION BY step_name ORDER BY run_id, step_no ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
