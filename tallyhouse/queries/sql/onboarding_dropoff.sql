WITH RECURSIVE steps(funnel, step_no, event_type) AS (
    VALUES ('onboarding', 1, 'install'), ('onboarding', 2, 'onboarding_complete'), ('onboarding', 3, 'school_linked'),
           ('scanning', 1, 'install'), ('scanning', 2, 'app_open'),
           ('scanning', 3, 'receipt_scan_started'), ('scanning', 4, 'receipt_scan_completed')
), moves AS (
    SELECT funnel, step_no, user_id, event_at
    FROM steps JOIN app_events USING (event_type)
    WHERE event_at IS NOT NULL AND (funnel = 'scanning' OR referral_id IS NOT NULL)
), reached(funnel, step_no, user_id, reached_at) AS (
    SELECT funnel, step_no, user_id, min(event_at) FROM moves WHERE step_no = 1 GROUP BY ALL
    UNION ALL
    SELECT funnel, moves.step_no, user_id, min(event_at)
    FROM reached JOIN moves USING (funnel, user_id)
    WHERE moves.step_no = reached.step_no + 1 AND event_at >= reached_at
    GROUP BY ALL
)
SELECT funnel, step_no, event_type, count(user_id) AS users,
       1 - users / nullif(lag(users) OVER (PARTITION BY funnel ORDER BY step_no), 0) AS drop_rate
FROM steps LEFT JOIN reached USING (funnel, step_no)
GROUP BY funnel, step_no, event_type
