SELECT *
FROM (SELECT avg((status IS NOT DISTINCT FROM 'converted')::INTEGER) AS referral_conversion_rate,
             avg(eligible_referral::INTEGER) AS eligible_rate,
             avg((within_48h_window IS TRUE)::INTEGER) AS within_48h_rate
      FROM ${fct_referral})
POSITIONAL JOIN (SELECT count(*) FILTER (event_type = 'receipt_scan_started') AS scan_started,
                        count(*) FILTER (event_type = 'receipt_scan_completed') AS scan_completed,
                        scan_completed / nullif(scan_started, 0) AS scan_completion_rate
                 FROM app_events)
POSITIONAL JOIN (SELECT sum(price_paid) AS purchase_spend, sum(points_earned)::BIGINT AS points_earned FROM purchases)
