WITH dated(table_name, d) AS (
    SELECT 'purchases', purchased_at::DATE FROM purchases
    UNION ALL SELECT 'referrals', sent_at::DATE FROM referrals
    UNION ALL SELECT 'app_events', event_at::DATE FROM app_events
), calendar AS (
    SELECT table_name, unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS d
    FROM (VALUES ('purchases'), ('referrals'), ('app_events')) names(table_name)
), counted AS (
    SELECT table_name, d, count(dated.d) AS row_count,
           lag(row_count) OVER (PARTITION BY table_name ORDER BY d) AS previous
    FROM calendar LEFT JOIN dated USING (table_name, d)
    GROUP BY table_name, d
)
SELECT table_name, d, row_count, row_count - previous AS delta, delta / nullif(previous, 0) AS change_ratio,
       (2 * abs(delta) > previous) IS TRUE AS is_anomaly
FROM counted
