-- The exact counts that active_users_approx estimates.
WITH opens AS (
    SELECT DISTINCT user_id, event_at::DATE AS active_on
    FROM app_events
    WHERE event_type = 'app_open' AND user_id IS NOT NULL AND event_at IS NOT NULL
)
SELECT d,
       count(DISTINCT user_id) FILTER (active_on = d) AS dau,
       count(DISTINCT user_id) FILTER (active_on > d - 7) AS wau,
       count(DISTINCT user_id) AS mau
FROM (SELECT DISTINCT active_on AS d FROM opens) JOIN opens ON active_on BETWEEN d - 29 AND d
GROUP BY d
