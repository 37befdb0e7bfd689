SELECT school_id, sum(price_paid) AS total_spend, sum(points_earned)::BIGINT AS total_points, count(*) AS purchases
FROM purchases LEFT JOIN app_users USING (user_id)
GROUP BY ALL
ORDER BY round(total_spend * 100) DESC NULLS LAST, school_id NULLS LAST
LIMIT 10
