WITH cells AS (
    SELECT field, value,
           CASE WHEN value IS NULL THEN 'null'
                WHEN value = '' THEN 'empty'
                WHEN column_type = 'DOUBLE' AND NOT isfinite(try_cast(value AS DOUBLE)) THEN 'non_finite'
                ELSE 'present' END AS state
    FROM (SELECT COLUMNS(* EXCLUDE (ingest_seq))::VARCHAR FROM retail_transactions)
         UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
    JOIN (DESCRIBE retail_transactions) ON column_name = field)
SELECT field, count(*) FILTER (state = 'null') AS null_rows,
       count(*) FILTER (state = 'non_finite') AS non_finite_rows,
       count(*) FILTER (state = 'empty') AS empty_rows, count(*) FILTER (state = 'present') AS present_rows,
       count(DISTINCT value) FILTER (state = 'present') AS distinct_values
FROM cells
GROUP BY field
