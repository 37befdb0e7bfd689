SELECT * EXCLUDE (_ingested_at), false AS is_added FROM app_users
UNION ALL BY NAME
SELECT referred_user_id AS user_id, lower(referred_email) AS email, school_id, converted_at AS created_at,
       'referral' AS marketing_channel, true AS is_added
FROM ${newest_referrals} LEFT JOIN app_users ON app_users.user_id = referrer_user_id
WHERE status = 'converted' AND referred_user_id IS NOT NULL AND referred_user_id NOT IN (SELECT user_id FROM app_users)
QUALIFY row_number() OVER (PARTITION BY referred_user_id ORDER BY converted_at NULLS LAST, referral_id) = 1
