WITH spending AS (SELECT user_id, sum(price_paid) AS spend FROM ${newest_purchases} GROUP BY ALL)
SELECT ancestor AS user_id, count(*) FILTER (steps = 1) AS direct_referrals, count(*) AS downline_users,
       max(steps) AS generations, ifnull(sum(spend), 0) AS downline_spend
FROM ${referral_ancestors} LEFT JOIN spending USING (user_id)
GROUP BY ancestor
