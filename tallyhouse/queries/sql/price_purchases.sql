WITH exact AS (
    SELECT purchases.*, points_per_dollar,
           round(price * 100)::HUGEINT * quantity * if(category = 'Snacks', 85, 100) AS hundredths_of_cents
    FROM purchases LEFT JOIN products USING (product_id)
), priced AS (
    SELECT *, round_even(if(hundredths_of_cents < 5000, 5000, hundredths_of_cents) / 100, 0) AS cents FROM exact
)
SELECT purchase_id, product_id, quantity, cents / 100 AS price_paid,
       round_even(cents * points_per_dollar / 100, 0)::BIGINT AS points_earned,
       dayname(purchased_at) AS day_of_week, hour(purchased_at)::INTEGER AS hour_of_day
FROM priced
