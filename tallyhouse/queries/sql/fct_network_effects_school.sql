SELECT school_id, count(DISTINCT root_user_id) AS original_referrers,
       count(*) FILTER (depth = 1) AS directly_referred, count(*) AS referred_users, max(depth) AS generations,
       referred_users / directly_referred AS amplification
FROM ${referral_depth} LEFT JOIN app_users ON app_users.user_id = root_user_id
WHERE depth > 0
GROUP BY school_id
