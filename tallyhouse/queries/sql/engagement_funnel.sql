SELECT min(event_at) AS min_dt, max(event_at) AS max_dt,
       count(event_at) FILTER (event_type = 'app_open') AS app_opens,
       count(event_at) FILTER (event_type = 'incentive_viewed') AS incentive_views,
       count(event_at) FILTER (event_type = 'receipt_scan_started') AS scan_started,
       count(event_at) FILTER (event_type = 'receipt_scan_completed') AS scan_completed,
       scan_started / greatest(app_opens, 1) AS open_to_scan_rate,
       scan_completed / greatest(scan_started, 1) AS scan_completion_rate
FROM app_events
