SELECT max(row_count) FILTER (table_name = 'app_users') AS users,
       max(row_count) FILTER (table_name = 'schools') AS schools,
       max(row_count) FILTER (table_name = 'purchases') AS purchases,
       max(row_count) FILTER (table_name = 'referrals') AS referrals
FROM ${table_freshness}
