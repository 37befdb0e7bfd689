SELECT table_name, happened_at::DATE AS d, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT (_ingested_at < '2024-06-01', _ingested_at < '2024-06-24')) AS loads,
       max(_ingested_at) AS last_ingested_at
FROM (SELECT 'referrals' AS table_name, referral_id AS id, sent_at AS happened_at, _ingested_at FROM referrals
      UNION ALL SELECT 'purchases', purchase_id, purchased_at, _ingested_at FROM purchases
      UNION ALL SELECT 'app_events', event_id, event_at, _ingested_at FROM app_events)
GROUP BY ALL
