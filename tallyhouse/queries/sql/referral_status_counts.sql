SELECT status, count(*) AS cnt FROM referrals GROUP BY ALL
