WITH passes AS (
    SELECT *, true AS is_backfilled FROM ${newest_purchases}
    UNION ALL
    (WITH purchases AS (SELECT * FROM purchases WHERE _ingested_at < '2024-06-01')
     SELECT *, false FROM ${newest_purchases})
)
SELECT school_id, purchased_at::DATE AS d, count(*) AS purchases, count(DISTINCT passes.user_id) AS buyers,
       sum(price_paid) AS spend, sum(points_earned)::BIGINT AS points, is_backfilled
FROM passes LEFT JOIN app_users USING (user_id)
WHERE is_backfilled = (d BETWEEN '2024-05-20' AND '2024-06-30')
GROUP BY ALL
