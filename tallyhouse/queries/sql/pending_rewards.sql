WITH progress AS (WITH referrals AS ${newest_referrals} SELECT * FROM ${fct_referral}), owed AS (
    SELECT referral_id, unnest(['referrer', 'referred']) AS party,
           unnest([referrer_user_id, referred_user_id]) AS user_id,
           greatest(onboarding_completed_at, qualifying_action_at) AS earned_at
    FROM progress
    WHERE eligible_referral
), paid AS (
    SELECT *, (SELECT min(event_at) FROM app_events e
               WHERE event_type = 'reward_awarded' AND e.referral_id = owed.referral_id AND e.user_id = owed.user_id)
              AS awarded_at
    FROM owed
)
SELECT *, epoch(ifnull(awarded_at, TIMESTAMP '2024-07-01') - earned_at) / 3600 AS hours_pending
FROM paid
WHERE hours_pending > 48
