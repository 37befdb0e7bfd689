WITH horizons AS (SELECT count(*) / 4 AS awards, unnest([30, 60, 90]) AS horizon_days FROM referrals),
     days AS (SELECT *, unnest(range(horizon_days + 1)) AS day FROM horizons)
SELECT horizon_days, (day // 7)::INTEGER AS week,
       max(5 * 0.75 * awards * (1 - exp(-day / 14))) AS cumulative_redeemed,
       max(5 * awards - 5 * 0.75 * awards * (1 - exp(-day / 14))) AS remaining_liability
FROM days
GROUP BY ALL
