WITH runs(built_on, sees_until, first_date, last_date) AS (
    VALUES (DATE '2024-06-30', TIMESTAMP '2024-06-30', DATE '-infinity', DATE '2024-06-23'),
           (DATE '2024-07-01', TIMESTAMP '2024-07-01', DATE '2024-06-24', DATE '2024-06-24'),
           (DATE '2024-07-02', TIMESTAMP 'infinity', DATE '2024-06-25', DATE 'infinity')
), seen AS (
    SELECT *
    FROM runs JOIN app_events ON _ingested_at <= sees_until
    QUALIFY row_number() OVER (PARTITION BY built_on, event_id ORDER BY _ingested_at DESC) = 1
)
SELECT user_id, event_at::DATE AS d, count(*) AS events,
       count(*) FILTER (event_type = 'app_open') AS app_opens,
       count(*) FILTER (event_type = 'incentive_viewed') AS incentive_views,
       count(*) FILTER (event_type = 'receipt_scan_started') AS scan_started,
       count(*) FILTER (event_type = 'receipt_scan_completed') AS scan_completed,
       built_on
FROM seen
WHERE user_id IS NOT NULL AND d BETWEEN first_date AND last_date
GROUP BY ALL
