SELECT * EXCLUDE (_ingested_at) REPLACE (lower(referred_email) AS referred_email) FROM referrals
