SELECT event_at::DATE AS d,
       count(DISTINCT event_id) FILTER (event_type = 'app_open') AS app_opens,
       count(DISTINCT event_id) FILTER (event_type = 'receipt_scan_started') AS scan_started,
       count(DISTINCT event_id) FILTER (event_type = 'receipt_scan_completed') AS scan_completed
FROM app_events
WHERE event_at IS NOT NULL
GROUP BY ALL
