SELECT *, scan_started / greatest(app_opens, 1) AS open_to_scan_rate,
       scan_completed / greatest(scan_started, 1) AS scan_completion_rate
FROM ${daily_activity}
