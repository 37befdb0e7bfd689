SELECT referral_id, user_id,
       min(event_at) FILTER (event_type = 'install') AS install_at,
       min(event_at) FILTER (event_type = 'referral_applied') AS referral_applied_at,
       min(event_at) FILTER (event_type = 'onboarding_complete') AS onboarding_completed_at,
       min(event_at) FILTER (event_type = 'school_linked') AS school_linked_at
FROM app_events
WHERE event_type IN ('install', 'referral_applied', 'onboarding_complete', 'school_linked')
GROUP BY ALL
HAVING referral_id IS NOT NULL
