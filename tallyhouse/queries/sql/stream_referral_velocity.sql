SELECT referrer_user_id, sent_at::DATE AS d, count(DISTINCT referral_id) AS invites_sent,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM referrals
WHERE referrer_user_id IS NOT NULL AND sent_at IS NOT NULL
GROUP BY ALL
HAVING invites_sent >= 8
