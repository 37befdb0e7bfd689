SELECT count(*) AS scoped_rows,
       count(*) FILTER (event_at NOT BETWEEN '2024-01-01 00:00:00' AND '2024-06-30 23:59:59') AS outside_rows,
       outside_rows / nullif(scoped_rows, 0) AS outside_share,
       (1000 * outside_rows > scoped_rows)::BIGINT AS failures
FROM app_events
WHERE event_type != 'install'
