WITH runs(built_on, sees_until, first_date, last_date) AS (
    VALUES (DATE '2024-06-30', TIMESTAMP '2024-06-30', DATE '-infinity', DATE '2024-06-23'),
           (DATE '2024-07-01', TIMESTAMP '2024-07-01', DATE '2024-06-24', DATE '2024-06-24'),
           (DATE '2024-07-02', TIMESTAMP 'infinity', DATE '2024-06-25', DATE 'infinity')
), seen AS (
    SELECT *
    FROM runs JOIN purchases ON _ingested_at <= sees_until
    QUALIFY row_number() OVER (PARTITION BY built_on, purchase_id ORDER BY _ingested_at DESC) = 1
)
SELECT school_id, purchased_at::DATE AS d, count(*) AS purchases, count(DISTINCT seen.user_id) AS buyers,
       sum(price_paid) AS spend, sum(points_earned)::BIGINT AS points, built_on
FROM seen LEFT JOIN app_users USING (user_id)
WHERE d BETWEEN first_date AND last_date
GROUP BY ALL
