SELECT * REPLACE (nullif(event_type, '') AS event_type, nullif(metadata_json, '') AS metadata_json)
FROM ${stg_events}
