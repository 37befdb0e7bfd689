WITH rewards AS ${reward_events}
SELECT md5(referral_id || '|' || user_id || '|' || ifnull(reward_type, '')) AS reward_id,
       referral_id, user_id, reward_type, event_at AS awarded_at,
       (SELECT min(other.event_at)
        FROM rewards other
        WHERE other.event_type = 'reward_redeemed'
          AND other.user_id = award.user_id AND other.referral_id = award.referral_id
          AND ifnull(other.reward_type, '') = ifnull(award.reward_type, '')) AS redeemed_at
FROM (SELECT DISTINCT * FROM rewards WHERE event_type = 'reward_awarded') award
