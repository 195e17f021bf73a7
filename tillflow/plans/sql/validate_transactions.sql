SELECT ingest_seq, rule
FROM (
    SELECT ingest_seq,
           Customer_ID IS NULL OR Name IS NULL AS no_customer,
           day IS NULL AS no_day,
           Total_Amount IS NULL AS no_amount,
           Product_Type IS NULL AS no_product,
           Order_Status IS NULL AS no_status,
           abs(Total_Amount - Total_Purchases * Amount) > 0.01 AS total_mismatch,
           "Year" <> year(day) AS year_mismatch,
           Ratings NOT BETWEEN 1 AND 5 AS rating_range
    FROM stored
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (ingest_seq))))
WHERE broken
