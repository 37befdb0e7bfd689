-- The verdict on each data contract, without the wording of errors.
WITH time_columns AS (
    SELECT relation, column_name, max(text::TIMESTAMP) AS newest
    FROM ${relation_cells}
    WHERE ends_with(column_name, '_at') OR column_name = 'purchase_date'
    GROUP BY ALL
), measured AS (
    SELECT name AS dataset, terms.layer, owner, freshness_field AS declared, column_name, newest, row_count,
           ifnull(sla.min_rows, 0) AS min_rows, ifnull(sla.fresh_within_days, 9999) AS max_days,
           epoch(TIMESTAMP '2024-07-04 12:00:00' - newest) / 86400 AS age
    FROM data_contracts terms
    LEFT JOIN ${star_schema_build} built ON built.relation = name
    LEFT JOIN time_columns ON time_columns.relation = name
          AND column_name = if(built.layer = 'raw', '_ingested_at', freshness_field)
)
SELECT dataset, layer, owner, if(row_count IS NULL, declared, column_name) AS freshness_field,
       newest AS max_freshness_ts, round_even(age, 2) AS age_days, max_days AS sla_fresh_within_days,
       row_count, min_rows AS sla_min_rows,
       CASE WHEN column_name IS NULL THEN 'ERROR'
            WHEN row_count >= min_rows AND age <= max_days THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN row_count >= min_rows THEN 'ROWCOUNT_OK' WHEN row_count < min_rows THEN 'ROWCOUNT<' || min_rows END
           || ', '
           || ifnull('FRESHNESS_COL=' || column_name, concat_ws(',', 'FRESHNESS_COL_MISSING=_ingested_at', declared))
           || ', '
           || CASE WHEN column_name IS NULL THEN 'FRESH_NA'
                   WHEN age <= max_days THEN 'FRESH_OK' ELSE 'STALE>' || max_days || 'd' END AS checks
FROM measured
