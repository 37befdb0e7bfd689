WITH ledger AS ${fct_rewards}, dates AS (
    SELECT awarded_at::DATE AS d FROM ledger
    UNION
    SELECT redeemed_at::DATE FROM ledger WHERE redeemed_at IS NOT NULL
)
SELECT d,
       (SELECT count(*) FROM ledger WHERE awarded_at::DATE IS NOT DISTINCT FROM d) AS awards,
       (SELECT count(*) FROM ledger WHERE redeemed_at::DATE = d) AS redeems,
       (SELECT count(*) FROM ledger WHERE d IS NULL OR awarded_at::DATE <= d) AS cum_awards,
       (SELECT count(redeemed_at) FROM ledger WHERE d IS NULL OR redeemed_at::DATE <= d) AS cum_redeems
FROM dates
