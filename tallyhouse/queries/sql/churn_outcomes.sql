-- The users that churn_model scores, and whether they left.
SELECT user_id, NOT bool_or(event_at >= '2024-06-01') AS churned
FROM app_events
WHERE user_id IS NOT NULL AND event_at >= '2024-05-02' AND event_at < '2024-07-01'
GROUP BY user_id
HAVING min(event_at) < '2024-06-01'
