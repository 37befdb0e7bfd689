WITH progress AS (WITH referrals AS ${newest_referrals} SELECT * FROM ${fct_referral})
SELECT event_id, award.referral_id, user_id, event_at AS awarded_at,
       CASE WHEN progress.referral_id IS NULL THEN 'unknown_referral'
            WHEN onboarding_completed_at IS NULL THEN 'missing_onboarding'
            WHEN qualifying_action_at IS NULL THEN 'missing_qualifying_action' END AS reason
FROM ${stream_event_dedup} award LEFT JOIN progress ON progress.referral_id = award.referral_id
WHERE event_type = 'reward_awarded' AND reason IS NOT NULL
