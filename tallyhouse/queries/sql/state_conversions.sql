-- The states and dates that conversion_forecast covers, with their real conversions.
WITH conversions AS (
    SELECT school_state AS state, converted_at::DATE AS converted_on
    FROM ${newest_referrals} LEFT JOIN ${dim_user} ON user_id = referrer_user_id
    WHERE status = 'converted'
), covered AS (
    SELECT state, unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT DISTINCT state FROM conversions WHERE converted_on < '2024-06-01')
)
SELECT *, (SELECT count(*) FROM conversions c WHERE c.state IS NOT DISTINCT FROM covered.state AND converted_on = d)
          AS actual
FROM covered
