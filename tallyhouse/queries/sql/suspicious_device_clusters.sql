WITH accounts AS (
    SELECT device_id, (SELECT count(*) FROM referrals WHERE referred_user_id = user_id AND status = 'converted') AS n
    FROM app_users
)
SELECT device_id, count(device_id) AS users_on_device, sum(n)::BIGINT AS converted_users_on_device
FROM accounts
GROUP BY ALL
HAVING users_on_device > 1
ORDER BY converted_users_on_device DESC, users_on_device DESC, device_id
LIMIT 25
