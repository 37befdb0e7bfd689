SELECT date_trunc('month', created_at)::DATE AS cohort_month, marketing_channel,
       count(DISTINCT user_id) AS users, count(DISTINCT referrer_user_id) AS inviters,
       count(referral_id) AS invites, count(*) FILTER (status = 'converted') AS conversions,
       invites / users AS invites_per_user, conversions / nullif(invites, 0) AS conversion_rate,
       conversions / users AS k_factor
FROM app_users LEFT JOIN ${newest_referrals} ON user_id = referrer_user_id
GROUP BY cohort_month, marketing_channel
