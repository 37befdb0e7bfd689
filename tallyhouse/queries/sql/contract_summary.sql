SELECT status, count(dataset) AS contracts
FROM (VALUES ('PASS'), ('FAIL'), ('ERROR')) statuses(status) LEFT JOIN ${contract_verdicts} USING (status)
GROUP BY status
