SELECT CASE within_48h_window WHEN true THEN 'within_48h' WHEN false THEN 'over_48h' ELSE 'missing_events' END
           AS bucket,
       count(*) AS cnt
FROM ${fct_referral}
WHERE status = 'converted'
GROUP BY ALL
