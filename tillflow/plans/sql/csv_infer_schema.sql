WITH declared AS (
    SELECT (row_number() OVER ())::INT AS position, column_name
    FROM (DESCRIBE SELECT * EXCLUDE (ingest_seq) FROM retail_transactions))
SELECT position, column_name, count(cells[position]) AS filled_cells, count(numbers[position]) AS number_cells,
       count(numbers[position]) FILTER (NOT regexp_matches(cells[position], '[.eE]')) AS integer_cells,
       CASE WHEN filled_cells = 0 THEN 'string'
            WHEN integer_cells = filled_cells THEN 'integer'
            WHEN number_cells = filled_cells THEN 'double'
            ELSE 'string' END AS inferred_type
FROM declared LEFT JOIN export_cells ON position <= len(cells)
GROUP BY position, column_name
