SELECT referrer_user_id, count(*) AS referrals_sent, count(*) FILTER (status = 'converted') AS conversions
FROM referrals
GROUP BY ALL
