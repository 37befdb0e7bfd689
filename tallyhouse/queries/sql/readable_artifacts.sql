SELECT run_id, kind, if(json_valid(body), body, NULL)::JSON AS document
FROM run_artifacts
WHERE json_type(document) = 'OBJECT'
