SELECT referrer_user_id, sent_at::DATE AS d, count(*) AS invites_sent
FROM referrals
GROUP BY ALL
HAVING invites_sent >= 8
ORDER BY invites_sent DESC, referrer_user_id NULLS LAST, d NULLS LAST
LIMIT 50
