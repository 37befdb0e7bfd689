WITH fields AS (
    SELECT *, [if(regexp_full_match(text, '-?[0-9]+'), try_cast(text AS BIGINT), NULL) FOR text IN f] AS n
    FROM ${landed_fields}
    WHERE feed = 'purchases' AND len(f) = 9
), good AS (
    SELECT n[1] AS purchase_id, n[2] AS user_id, n[3] AS product_id, try_cast(n[4] AS INTEGER) AS quantity,
           if(regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[5] AS DOUBLE), NULL) AS price_paid,
           try_cast(n[6] AS INTEGER) AS points_earned,
           if(strftime(try_cast(f[7] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[7], try_cast(f[7] AS TIMESTAMP), NULL)
               AS purchased_at,
           f[8] AS day_of_week, try_cast(n[9] AS INTEGER) AS hour_of_day
    FROM fields
    WHERE list_count(n[1:3]) = 3
      AND [text IS NULL FOR text IN f[4:9]] = [quantity IS NULL, price_paid IS NULL, points_earned IS NULL,
                                               purchased_at IS NULL, day_of_week IS NULL, hour_of_day IS NULL]
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT *, if(purchase_id IN (SELECT purchase_id FROM purchases), 'updated', 'inserted') AS merge_action FROM good
UNION ALL
SELECT * EXCLUDE (_ingested_at), 'kept' FROM ${newest_purchases} ANTI JOIN good USING (purchase_id)
