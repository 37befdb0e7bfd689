WITH starts AS (
    SELECT *, (name, category, price, points_per_dollar) AS attributes
    FROM (SELECT DISTINCT * FROM product_extracts)
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY product_id ORDER BY extracted_at)
)
SELECT product_id, (row_number() OVER versions)::INTEGER AS version_no, name, category, price, points_per_dollar,
       extracted_at AS valid_from, lead(extracted_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY product_id ORDER BY extracted_at)
