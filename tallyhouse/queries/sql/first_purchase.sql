SELECT user_id, purchased_at AS first_purchase_at
FROM purchases
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY purchased_at NULLS LAST) = 1
