SELECT * FROM ${fct_rewards}
