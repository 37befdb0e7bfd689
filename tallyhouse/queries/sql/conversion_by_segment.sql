WITH segmented AS (
    SELECT status, unnest(['all', 'channel', 'cohort', 'school', 'user_type']) AS dimension,
           unnest(['all', marketing_channel, strftime(created_at, '%Y-%m'), school_id::VARCHAR, user_type]) AS segment
    FROM ${newest_referrals} LEFT JOIN app_users ON user_id = referrer_user_id
)
SELECT dimension, segment, count(*) AS sent,
       count(*) FILTER (status IN ('clicked', 'converted')) AS clicked,
       count(*) FILTER (status = 'converted') AS converted,
       clicked / sent AS click_rate, converted / sent AS conversion_rate
FROM segmented
GROUP BY dimension, segment
