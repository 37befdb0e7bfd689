WITH invitations AS ${newest_referrals}, rewarded AS (
    SELECT * FROM invitations WHERE status = 'converted' AND referred_user_id IS NOT NULL AND converted_at IS NOT NULL
)
SELECT referral_id * 8 + 1 AS event_id, referrer_user_id AS user_id, 'invite_sent' AS event_type,
       sent_at AS event_at, referral_id, '{}' AS metadata_json
FROM invitations
UNION ALL
SELECT user_id * 8, user_id, 'install', created_at, NULL, '{}' FROM app_users
UNION ALL
SELECT referral_id * 8 + 2, referrer_user_id, 'reward_awarded', converted_at, referral_id,
       '{"reward_type":"referrer_bonus"}'
FROM rewarded
UNION ALL
SELECT referral_id * 8 + 3, referred_user_id, 'reward_awarded', converted_at, referral_id,
       '{"reward_type":"referred_bonus"}'
FROM rewarded
UNION ALL
SELECT purchase_id * 8 + 4, user_id, 'receipt_scan_completed', purchased_at, NULL, '{}' FROM ${newest_purchases}
