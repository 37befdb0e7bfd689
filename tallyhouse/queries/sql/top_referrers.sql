SELECT *, conversions / referrals_sent AS conversion_rate
FROM ${referrer_degree}
ORDER BY conversions DESC, referrer_user_id NULLS LAST
LIMIT 15
