SELECT referrals_sent, count(*) AS users FROM ${referrer_degree} GROUP BY ALL
