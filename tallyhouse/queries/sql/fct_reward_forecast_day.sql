WITH still_open AS (
    SELECT reward_type, 0.75 * exp(-epoch(TIMESTAMP '2024-07-01' - awarded_at) / 86400 / 14) AS q
    FROM ${fct_rewards}
    WHERE awarded_at < '2024-07-01' AND (redeemed_at < '2024-07-01') IS NOT TRUE
), days AS (
    SELECT reward_type, count(*) AS outstanding, sum(q / (0.25 + q)) AS expected, unnest(range(91))::INTEGER AS day
    FROM still_open
    GROUP BY reward_type
)
SELECT reward_type, day, outstanding, 5 * expected * (1 - exp(-day / 14)) AS cumulative_redeemed,
       5 * outstanding - cumulative_redeemed AS remaining_liability
FROM days
