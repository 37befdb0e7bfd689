WITH school_days AS (
    SELECT school_id, count(*) / 4 AS awards, unnest(range(61))::INTEGER AS day
    FROM referrals LEFT JOIN app_users ON user_id = referrer_user_id
    GROUP BY school_id
)
SELECT school_id, day, 5 * 0.75 * awards * (1 - exp(-day / 14)) AS cumulative_redeemed,
       5 * awards - cumulative_redeemed AS remaining_liability
FROM school_days
