WITH typed AS (
    SELECT *, [if(regexp_full_match(text, '-?[0-9]+'), try_cast(text AS BIGINT), NULL) FOR text IN f] AS ids,
           if(strftime(try_cast(f[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[4], try_cast(f[4] AS TIMESTAMP), NULL)
               AS moment
    FROM ${landed_fields}
    WHERE feed = 'events'
), judged AS (
    SELECT *, CASE WHEN len(f) IS DISTINCT FROM 6 THEN 'malformed'
                   WHEN list_count([f[1], f[2], f[5]]) > list_count([ids[1], ids[2], ids[5]])
                        OR f[4] IS NOT NULL AND moment IS NULL THEN 'bad_value'
                   WHEN f[1] IS NULL OR f[2] IS NULL THEN 'missing_key'
                   ELSE 'accepted' END AS outcome,
           outcome = 'accepted' AS ok
    FROM typed
)
SELECT file_name, line_no, outcome, if(ok, ids[1], NULL) AS event_id, if(ok, ids[2], NULL) AS user_id,
       if(ok, f[3], NULL) AS event_type, if(ok, moment, NULL) AS event_at, if(ok, ids[5], NULL) AS referral_id,
       if(ok, f[6], NULL) AS metadata_json, landed_at AS _ingested_at
FROM judged
