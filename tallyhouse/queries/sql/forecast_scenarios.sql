WITH by_conversion AS (SELECT unnest(range(5, 61, 5))::INTEGER AS conv_pct, * FROM ${forecast_baseline}),
     by_redemption AS (SELECT unnest(range(30, 96, 5))::INTEGER AS redeem_pct, * FROM by_conversion),
     by_amount AS (SELECT unnest(range(1, 21))::INTEGER AS reward_amount, * FROM by_redemption)
SELECT conv_pct, redeem_pct, reward_amount, total_referrals, historical_conversions,
       total_referrals * conv_pct / 100 AS expected_awards,
       expected_awards * redeem_pct / 100 AS expected_redeems,
       expected_awards * reward_amount AS total_liability,
       expected_redeems * reward_amount AS expected_cash_out
FROM by_amount
