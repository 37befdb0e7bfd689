SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at DESC) = 1
