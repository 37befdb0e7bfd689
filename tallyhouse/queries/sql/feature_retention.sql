WITH features(feature) AS (
    VALUES ('incentive_viewed'), ('receipt_scan_completed'), ('invite_sent'), ('school_linked')
), covered AS (
    SELECT user_id, created_at, unnest((SELECT list(feature) FROM features)) AS feature
    FROM app_users
    WHERE created_at >= '2024-01-01' AND created_at < '2024-05-27'
), behavior AS (
    SELECT feature,
           EXISTS (FROM app_events e WHERE e.user_id = covered.user_id AND event_type = feature
                   AND event_at >= created_at AND event_at < created_at + INTERVAL 7 DAY) AS adopted,
           EXISTS (FROM app_events e WHERE e.user_id = covered.user_id AND event_type = 'app_open'
                   AND event_at >= created_at + INTERVAL 28 DAY AND event_at < created_at + INTERVAL 35 DAY) AS retained
    FROM covered
)
SELECT feature, count(adopted) AS users, count(*) FILTER (adopted) AS adopters,
       avg(retained::INTEGER) FILTER (adopted) AS adopter_retention,
       avg(retained::INTEGER) FILTER (NOT adopted) AS other_retention,
       adopter_retention / nullif(other_retention, 0) AS lift
FROM features LEFT JOIN behavior USING (feature)
GROUP BY feature
