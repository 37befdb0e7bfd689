SELECT date_trunc('month', purchase_date)::DATE AS month_start, product_category,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(price_paid) AS spend
FROM ${fct_purchase}
WHERE school_id IN (SELECT school_id FROM schools WHERE state = 'CA')
  AND purchase_date BETWEEN '2024-03-01' AND '2024-05-31'
GROUP BY ALL
