-- The observations that redemption_model is fitted to.
SELECT reward_type, (redeemed_at < '2024-07-01') IS NOT TRUE AS is_open,
       epoch(if(is_open, TIMESTAMP '2024-07-01', redeemed_at) - awarded_at) / 86400 AS days
FROM ${fct_rewards}
WHERE awarded_at < '2024-07-01' AND days >= 0
