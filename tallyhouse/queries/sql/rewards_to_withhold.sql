SELECT reward_id, referral_id, user_id, reward_type, awarded_at, violations, 5::DOUBLE AS amount
FROM ${fct_rewards}
JOIN (SELECT referral_id, string_agg(DISTINCT violation, ',' ORDER BY violation) AS violations
      FROM ${referral_rule_violations} GROUP BY referral_id) USING (referral_id)
WHERE redeemed_at IS NULL
