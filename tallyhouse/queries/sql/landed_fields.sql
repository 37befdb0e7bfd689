-- The unquoted fields of each landed line, or null if its quoting is invalid.
SELECT *, if(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'),
             [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
              FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
             NULL) AS f
FROM landing_lines
WHERE line_no > 1
