WITH checked AS (
    SELECT *, CASE
        WHEN cells[1] IS NOT NULL AND numbers[1] IS NULL THEN 'Transaction_ID'
        WHEN cells[2] IS NOT NULL AND numbers[2] IS NULL THEN 'Customer_ID'
        WHEN cells[5] IS NOT NULL AND numbers[5] IS NULL THEN 'Phone'
        WHEN cells[9] IS NOT NULL AND numbers[9] IS NULL THEN 'Zipcode'
        WHEN cells[11] IS NOT NULL AND numbers[11] IS NULL THEN 'Age'
        WHEN cells[16] IS NOT NULL AND numbers[16] IS NULL THEN 'Year'
        WHEN cells[19] IS NOT NULL AND numbers[19] IS NULL THEN 'Total_Purchases'
        WHEN cells[20] IS NOT NULL AND numbers[20] IS NULL THEN 'Amount'
        WHEN cells[21] IS NOT NULL AND numbers[21] IS NULL THEN 'Total_Amount'
        WHEN cells[29] IS NOT NULL AND numbers[29] IS NULL THEN 'Ratings' END AS unreadable
    FROM export_cells)
SELECT line_id, file_name, csv_line,
       CASE WHEN len(regexp_extract_all(csv_line, '"')) % 2 = 1 THEN 'bad_quotes'
            WHEN len(cells) < 30 THEN 'too_few_cells'
            WHEN len(cells) > 30 THEN 'too_many_cells'
            WHEN unreadable IS NOT NULL THEN 'bad_number' END AS reason,
       CASE WHEN reason = 'bad_number' THEN unreadable END AS bad_field
FROM checked
WHERE reason IS NOT NULL
