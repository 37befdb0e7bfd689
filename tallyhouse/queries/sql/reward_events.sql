SELECT event_type, referral_id, user_id,
       regexp_extract(metadata_json, '"reward_type":"([^"]+)"', 1) AS reward_type,
       event_at
FROM app_events
WHERE event_type IN ('reward_awarded', 'reward_redeemed')
