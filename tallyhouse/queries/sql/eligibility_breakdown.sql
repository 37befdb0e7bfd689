SELECT reason AS bucket, count(*) AS cnt FROM ${referral_eligibility} GROUP BY ALL
