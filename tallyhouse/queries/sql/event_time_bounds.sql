SELECT min(event_at) AS min_dt, max(event_at) AS max_dt FROM app_events
