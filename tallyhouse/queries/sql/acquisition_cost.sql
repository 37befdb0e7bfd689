WITH charges AS (
    SELECT referred_user_id FROM ${fct_rewards} JOIN ${newest_referrals} USING (referral_id)
), accounts AS (
    SELECT marketing_channel,
           user_id IN (SELECT user_id FROM app_events WHERE event_type = 'app_open') AS is_active,
           (SELECT count(*) FROM charges WHERE referred_user_id = user_id) AS awards
    FROM app_users
)
SELECT marketing_channel, count(*) AS users, count(*) FILTER (is_active) AS active_users,
       5 * sum(awards)::DOUBLE AS reward_cost, reward_cost / nullif(active_users, 0) AS cost_per_active_user
FROM accounts
GROUP BY marketing_channel
