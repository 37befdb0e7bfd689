SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY _ingested_at DESC) = 1
