WITH manifests AS (
    SELECT run_id, document, (document -> 'steps')::JSON[] AS steps FROM ${readable_artifacts} WHERE kind = 'manifest'
), steps AS (
    SELECT run_id, generate_subscripts(steps, 1)::INTEGER AS step_no, unnest(steps) AS step FROM manifests
)
SELECT run_id, ifnull(document ->> 'status', 'unknown') AS status,
       if(status = 'success', '-', ifnull(document ->> 'failed_step', '-')) AS failed_step,
       (document ->> 'duration_seconds')::DOUBLE AS run_seconds,
       run_id IN (SELECT run_id FROM run_artifacts WHERE kind = 'manifest' ORDER BY run_id DESC LIMIT 25) AS is_recent,
       step_no, step ->> 'name' AS step_name, (step -> 'cmd')::VARCHAR[] AS cmd,
       (step ->> 'return_code')::INTEGER AS return_code, (step ->> 'duration_seconds')::DOUBLE AS step_seconds
FROM manifests LEFT JOIN steps USING (run_id)
