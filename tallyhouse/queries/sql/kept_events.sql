SELECT * FROM ${stream_event_dedup}
WHERE user_id IS NOT NULL
QUALIFY event_type IS DISTINCT FROM 'reward_awarded' OR referral_id IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY event_type, referral_id, user_id,
                 regexp_extract(ifnull(metadata_json, ''), '"reward_type":"([^"]+)"', 1)
    ORDER BY event_at NULLS LAST, event_id)
