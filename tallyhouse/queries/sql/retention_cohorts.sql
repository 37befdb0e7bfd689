WITH members AS (
    SELECT user_id, date_trunc('week', created_at)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM app_users
)
SELECT cohort_week, ((event_at::DATE - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention_rate
FROM members JOIN app_events USING (user_id)
WHERE event_type = 'app_open' AND event_at >= cohort_week
GROUP BY cohort_week, week_offset, cohort_size
