-- What a not-null and a uniqueness check would find in every column of every relation.
WITH copies AS (SELECT relation, column_name, text, count(*) AS n FROM ${relation_cells} GROUP BY ALL)
SELECT relation, 'not_null' AS check_type, column_name, sum(if(text IS NULL, n, 0))::BIGINT AS failures
FROM copies GROUP BY ALL
UNION ALL
SELECT relation, 'unique', column_name, count(text) FILTER (n > 1) FROM copies GROUP BY ALL
