-- The weights that weighted_user_sample draws by.
SELECT user_id, count(*) AS weight FROM purchases SEMI JOIN app_users USING (user_id) GROUP BY user_id
