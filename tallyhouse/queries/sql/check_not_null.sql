SELECT * FROM ${fct_rewards} WHERE reward_id IS NULL
