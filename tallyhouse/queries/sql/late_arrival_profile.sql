WITH deliveries(table_name, id, happened_at, arrived_at) AS (
    SELECT 'purchases', purchase_id, purchased_at, _ingested_at FROM purchases
    UNION ALL SELECT 'referrals', referral_id, sent_at, _ingested_at FROM referrals
    UNION ALL SELECT 'app_events', event_id, event_at, _ingested_at FROM app_events
), delays AS (
    SELECT table_name, greatest(arrived_at::DATE - happened_at::DATE, 0)::INTEGER AS days_late,
           cume_dist() OVER (PARTITION BY table_name ORDER BY days_late) AS cumulative_share
    FROM (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY arrived_at) = 1)
    WHERE happened_at IS NOT NULL
)
SELECT table_name, days_late, count(*) AS records, cumulative_share FROM delays GROUP BY ALL
