WITH ancestors AS ${referral_ancestors}
SELECT user_id, max(ancestor) FILTER (steps = 1) AS parent_user_id,
       max(ancestor) FILTER (is_root) AS root_user_id, max(steps) FILTER (is_root) AS depth
FROM ancestors GROUP BY ALL
UNION
SELECT ancestor, NULL, ancestor, 0 FROM ancestors WHERE is_root
