SELECT * FROM ${referrer_degree} ORDER BY conversions DESC, referrals_sent DESC, referrer_user_id NULLS LAST LIMIT 25
