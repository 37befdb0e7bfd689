SELECT * FROM referrals QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY _ingested_at DESC) = 1
