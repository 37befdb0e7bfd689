-- The referrals that conversion_model scores, and what became of them.
SELECT referral_id, status IS NOT DISTINCT FROM 'converted' AS converted
FROM ${newest_referrals}
WHERE sent_at >= '2024-05-01'
