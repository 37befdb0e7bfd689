SELECT school_id, count(*) AS referrals_sent, count(*) FILTER (status = 'converted') AS conversions,
       conversions / referrals_sent AS conversion_rate
FROM referrals JOIN app_users ON user_id = referrer_user_id
GROUP BY school_id
ORDER BY conversions DESC, school_id NULLS LAST
LIMIT 20
