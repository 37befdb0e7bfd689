SELECT reward_type, count(*) - count(redeemed_at) AS outstanding_rewards
FROM ${fct_rewards}
GROUP BY ALL
HAVING outstanding_rewards > 0
