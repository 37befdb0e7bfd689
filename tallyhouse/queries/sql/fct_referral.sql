SELECT invitation.*,
       reached.* EXCLUDE (referral_id, user_id),
       first_purchase_at,
       list_min([school_linked_at, first_purchase_at]) AS qualifying_action_at,
       date_trunc('hour', referral_applied_at) <= date_trunc('hour', install_at) + INTERVAL 48 HOUR
           AS within_48h_window,
       coalesce(status, 'converted') = 'converted' AND within_48h_window IS TRUE
           AND onboarding_completed_at IS NOT NULL AND qualifying_action_at IS NOT NULL AS eligible_referral
FROM ${stg_referrals} invitation
LEFT JOIN ${first_purchase} buyer ON buyer.user_id = referred_user_id
LEFT JOIN ${referral_milestones} reached
       ON reached.user_id = referred_user_id AND reached.referral_id = invitation.referral_id
