WITH earlier AS (
    WITH referrals AS (SELECT * FROM referrals WHERE _ingested_at < '2024-06-01'),
         app_events AS (SELECT * FROM app_events WHERE _ingested_at < '2024-06-01'),
         purchases AS (SELECT * FROM purchases WHERE _ingested_at < '2024-06-01')
    SELECT * FROM ${fct_referral_incremental}
), sides AS (
    SELECT referral_id, to_json(earlier) AS a, to_json(later) AS b,
           earlier.eligible_referral AS was_eligible, later.eligible_referral AS is_eligible
    FROM earlier FULL JOIN ${fct_referral_incremental} later USING (referral_id)
)
SELECT referral_id,
       CASE WHEN was_eligible IS NULL THEN 'added' WHEN is_eligible IS NULL THEN 'removed' ELSE 'changed' END AS change,
       if(change = 'changed',
          array_to_string([name FOR name IN json_keys(a) IF (a ->> name) IS DISTINCT FROM (b ->> name)], ','),
          NULL) AS changed_columns,
       was_eligible, is_eligible
FROM sides
WHERE a IS DISTINCT FROM b
