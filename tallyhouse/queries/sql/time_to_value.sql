WITH actions AS (
    SELECT user_id, purchased_at AS acted_at FROM purchases
    UNION ALL
    SELECT user_id, event_at FROM app_events WHERE event_type = 'school_linked'
), waits AS (
    SELECT *, epoch(acted_at - created_at) / 3600 AS hours
    FROM app_users ASOF LEFT JOIN actions ON actions.user_id = app_users.user_id AND created_at <= acted_at
    WHERE created_at IS NOT NULL
)
SELECT date_trunc('month', created_at)::DATE AS cohort_month, marketing_channel, count(*) AS users,
       count(hours) AS activated_users, avg(hours) AS avg_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM waits
GROUP BY ALL
