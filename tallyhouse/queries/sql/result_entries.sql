SELECT run_id, generate_subscripts(entries, 1)::INTEGER AS result_no, unnest(entries) AS entry
FROM (SELECT run_id, (document -> 'results')::JSON[] AS entries FROM ${readable_artifacts} WHERE kind = 'results')
