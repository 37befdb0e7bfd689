WITH lines AS (
    SELECT run_id, generate_subscripts(pieces, 1)::INTEGER AS line_no, unnest(pieces) AS line_text
    FROM (SELECT run_id, regexp_split_to_array(log_text, '\r\n|\n|\r') AS pieces FROM run_logs)
)
SELECT * FROM lines
WHERE contains(lower(line_text), 'error')
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no) <= 1200
