SELECT count(*) AS total_referrals, count(*) FILTER (status = 'converted') AS historical_conversions FROM referrals
