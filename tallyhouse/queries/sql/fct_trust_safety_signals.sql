WITH sent AS ${newest_referrals}, signals AS (
    SELECT user_id,
           (SELECT count(*) FROM app_users other WHERE other.device_id = nullif(me.device_id, '')) AS users_on_device,
           (SELECT ifnull(max(n), 0)
            FROM (SELECT count(sent_at) AS n FROM sent WHERE referrer_user_id = me.user_id GROUP BY sent_at::DATE))
               AS max_daily_invites,
           (SELECT count(*) FROM sent WHERE referrer_user_id = me.user_id AND status = 'converted') AS conversions,
           (SELECT count(*) FROM sent JOIN app_users other ON other.user_id = referred_user_id
            WHERE referrer_user_id = me.user_id AND status = 'converted'
              AND other.device_id = nullif(me.device_id, '')) AS same_device_conversions
    FROM app_users me
)
SELECT *, users_on_device > 1 OR max_daily_invites >= 8 OR same_device_conversions > 0 AS is_flagged FROM signals
