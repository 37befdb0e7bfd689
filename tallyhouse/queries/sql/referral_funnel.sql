SELECT status, count(*) AS cnt,
       count(*) FILTER (within_48h_window) / cnt AS pct_within_48h,
       count(*) FILTER (eligible_referral) / cnt AS pct_eligible
FROM ${fct_referral}
GROUP BY status
