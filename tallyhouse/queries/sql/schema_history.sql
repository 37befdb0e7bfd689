WITH schemas AS (
    SELECT run_id, unnest(map_entries(from_json(document -> 'schemas', '"MAP(VARCHAR, MAP(VARCHAR, JSON[]))"'))) AS s
    FROM ${readable_artifacts}
    WHERE kind = 'schema'
), tables AS (
    SELECT run_id, s.key AS schema_name, unnest(map_entries(s.value)) AS t FROM schemas
), entries AS (
    SELECT run_id, schema_name, t.key AS table_name, generate_subscripts(t.value, 1)::INTEGER AS ordinal,
           unnest(t.value) AS entry
    FROM tables
)
SELECT * EXCLUDE (entry), entry ->> 'column' AS column_name, entry ->> 'type' AS data_type,
       entry ->> 'nullable' AS nullable
FROM entries
