SELECT referral_id, install_at, referral_applied_at, within_48h_window FROM ${fct_referral}
