WITH counts AS (
    SELECT count(*) AS total_referrals,
           count(*) FILTER (status = 'converted') AS total_conversions,
           total_conversions / nullif(total_referrals, 0) AS conversion_rate,
           count(referred_user_id) FILTER (status = 'converted') AS conversions,
           (SELECT count(DISTINCT [user_id]) FROM app_events WHERE event_type = 'app_open') AS active_users
    FROM referrals
)
SELECT *, conversions / nullif(active_users, 0) AS k_factor_proxy FROM counts
