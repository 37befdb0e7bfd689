WITH RECURSIVE identifiers AS (
    SELECT user_id, unnest(['d' || nullif(device_id, ''), 'e' || nullif(lower(trim(email, ' ')), '')]) AS identifier
    FROM app_users
), spokes AS (
    SELECT user_id AS a, min(user_id) OVER (PARTITION BY identifier) AS b
    FROM identifiers
    WHERE identifier IS NOT NULL
    QUALIFY a != b
), links AS (
    SELECT * FROM (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes)
), reached(user_id, origin) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b
), members AS (
    SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY ALL
), inside AS (
    SELECT sender.ring_id, count(*) AS n
    FROM ${newest_referrals}
    JOIN members sender ON sender.user_id = referrer_user_id
    JOIN members invitee ON invitee.user_id = referred_user_id AND invitee.ring_id = sender.ring_id
    WHERE status = 'converted'
    GROUP BY ALL
)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, ifnull(n, 0) AS inside_conversions
FROM members LEFT JOIN inside USING (ring_id)
