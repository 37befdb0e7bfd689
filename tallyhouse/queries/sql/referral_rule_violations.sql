WITH judged AS (
    SELECT referral_id, referrer_user_id, referred_user_id,
           referrer_user_id = referred_user_id AS same_user,
           NOT same_user AND sender.device_id = invitee.device_id AND sender.device_id != '' AS same_device,
           NOT same_user AND lower(trim(sender.email, ' ')) = nullif(lower(trim(referred_email, ' ')), '')
               AS same_email,
           invitee.created_at < sent_at AS existing_user,
           row_number() OVER (PARTITION BY referred_user_id ORDER BY converted_at NULLS LAST, referral_id) > 1
               AS converted_again
    FROM ${newest_referrals}
    LEFT JOIN app_users sender ON sender.user_id = referrer_user_id
    LEFT JOIN app_users invitee ON invitee.user_id = referred_user_id
    WHERE status = 'converted' AND referred_user_id IS NOT NULL
)
SELECT referral_id, violation, referrer_user_id, referred_user_id
FROM judged UNPIVOT (is_broken FOR violation IN (same_user, same_device, same_email, existing_user, converted_again))
WHERE is_broken
