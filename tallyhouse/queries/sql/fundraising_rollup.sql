SELECT CASE grouping(state, city, school_id) WHEN 0 THEN 'school' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END
           AS geo_level,
       grouping(month_start) = 0 AS by_month, grouping(category) = 0 AS by_category,
       state, city, school_id, month_start, category AS product_category,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       sum(price_paid) AS spend, sum(points_earned)::BIGINT AS points
FROM (
    SELECT user_id, school_id, state, city, category, price_paid, points_earned,
           date_trunc('month', purchased_at)::DATE AS month_start
    FROM ${newest_purchases}
    LEFT JOIN app_users USING (user_id) LEFT JOIN schools USING (school_id) LEFT JOIN products USING (product_id)
)
GROUP BY ROLLUP (state, city, school_id), CUBE (month_start, category)
HAVING count(*) > 0
