-- Every referred user with each other user above them, and the steps up to that one.
WITH RECURSIVE parents AS (
    SELECT referred_user_id AS child, referrer_user_id AS parent
    FROM ${newest_referrals}
    WHERE status = 'converted' AND referrer_user_id != referred_user_id
    QUALIFY row_number() OVER (PARTITION BY referred_user_id ORDER BY converted_at NULLS LAST, referral_id) = 1
), walks(path) AS (
    SELECT [child, parent] FROM parents
    UNION ALL
    SELECT list_append(path, parent) FROM walks JOIN parents ON child = path[-1] WHERE NOT list_contains(path, parent)
)
SELECT path[1] AS user_id, path[-1] AS ancestor, (len(path) - 1)::INTEGER AS steps,
       ancestor NOT IN (SELECT child FROM parents) AS is_root
FROM walks
