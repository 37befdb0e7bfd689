SELECT referral_id, eligible_referral,
       coalesce(
           if(status != 'converted', 'not_converted', NULL),
           if(NOT within_48h_window, 'over_48h', NULL),
           if(onboarding_completed_at IS NULL, 'missing_onboarding', NULL),
           if(qualifying_action_at IS NULL, 'missing_qualifying_action', NULL),
           if(eligible_referral, 'eligible', 'missing_events')
       ) AS reason
FROM ${fct_referral}
