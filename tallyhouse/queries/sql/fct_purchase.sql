SELECT purchase_id, user_id,
       (SELECT school_id FROM app_users WHERE app_users.user_id = line.user_id) AS school_id,
       product_id,
       (SELECT category FROM products WHERE products.product_id = line.product_id) AS product_category,
       quantity, price_paid, points_earned, purchased_at, purchased_at::DATE AS purchase_date,
       day_of_week, hour_of_day
FROM purchases line
