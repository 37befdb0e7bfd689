SELECT run_id, result_no,
       ifnull(entry -> 'node' ->> 'unique_id', entry ->> 'unique_id') AS unique_id,
       ifnull(entry -> 'node' ->> 'name', split(unique_id, '.')[3]) AS name,
       ifnull(entry -> 'node' ->> 'resource_type', split(unique_id, '.')[1]) AS resource_type,
       entry ->> 'status' AS status, (entry ->> 'execution_time')::DOUBLE AS execution_time_s,
       substring(ifnull(entry ->> 'message', ''), 1, 300) AS message,
       (entry ->> 'failures')::BIGINT AS failures, entry ->> 'thread_id' AS thread_id
FROM ${result_entries}
WHERE resource_type = 'test'
