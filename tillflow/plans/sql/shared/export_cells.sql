-- The cells of every export line that holds a record: as text, and as numbers where they are that.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || csv_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
    ) AS cells
    FROM retail_csv_lines)
SELECT *, list_transform(cells, lambda cell: CASE
           WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END) AS numbers
FROM split
WHERE csv_line <> '' AND cells[1] IS DISTINCT FROM 'Transaction_ID'
