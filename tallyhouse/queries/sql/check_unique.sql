SELECT reward_id AS unique_field, count(reward_id) AS n_records FROM ${fct_rewards} GROUP BY ALL HAVING n_records > 1
