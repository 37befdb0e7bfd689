SELECT user_type, count(*) AS purchases, sum(price_paid) AS spend
FROM purchases JOIN app_users USING (user_id)
WHERE purchased_at::DATE >= (SELECT min(event_at)::DATE FROM app_events)
  AND purchased_at::DATE <= (SELECT max(event_at)::DATE FROM app_events)
GROUP BY ALL
