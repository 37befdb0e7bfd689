SELECT dataset, test, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'error' END AS status
FROM (SELECT DISTINCT name AS dataset, unnest(critical_tests) AS test FROM data_contracts)
LEFT JOIN ${column_failures} ON relation = dataset AND test = check_type || '(' || column_name || ')'
WHERE test IS NOT NULL
