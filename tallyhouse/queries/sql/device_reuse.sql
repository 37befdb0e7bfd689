SELECT device_id, count(device_id) AS users_on_device
FROM app_users
GROUP BY ALL
HAVING users_on_device > 1
ORDER BY users_on_device DESC, device_id
LIMIT 50
