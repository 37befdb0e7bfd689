WITH scans AS (
    SELECT event_type, event_at, lead(event_type) OVER own AS next_type,
           epoch(lead(event_at) OVER own - event_at) AS seconds
    FROM ${stream_event_dedup}
    WHERE user_id IS NOT NULL AND event_at IS NOT NULL
      AND event_type IN ('receipt_scan_started', 'receipt_scan_completed')
    WINDOW own AS (PARTITION BY user_id ORDER BY event_at, event_id)
), attempts AS (
    SELECT event_at::DATE AS d, if(next_type = 'receipt_scan_completed' AND seconds <= 1800, seconds, NULL) AS took
    FROM scans
    WHERE event_type = 'receipt_scan_started'
)
SELECT d, count(*) AS attempts, count(took) AS completed, count(took) / count(*) AS completion_rate,
       avg(took) AS avg_seconds
FROM attempts
GROUP BY d
