SELECT user_id, first_name, last_name, email, school_id,
       (SELECT name FROM schools WHERE schools.school_id = account.school_id) AS school_name,
       (SELECT state FROM schools WHERE schools.school_id = account.school_id) AS school_state,
       created_at, user_type, is_verified, device_id, marketing_channel
FROM ${stg_users} account
