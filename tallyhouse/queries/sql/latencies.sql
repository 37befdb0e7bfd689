-- The values whose quantiles latency_quantiles_approx estimates.
WITH spans(measure, span) AS (
    SELECT 'conversion', converted_at - sent_at FROM ${newest_referrals} WHERE status = 'converted'
    UNION ALL SELECT 'redemption', redeemed_at - awarded_at FROM ${fct_rewards}
    UNION ALL SELECT 'ingestion', _ingested_at - event_at FROM app_events
)
SELECT measure, epoch(span) / 3600 AS hours FROM spans WHERE span IS NOT NULL
