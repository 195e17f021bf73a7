WITH counted AS (
    SELECT *, list_count(list_value(UNPACK(COLUMNS(* EXCLUDE (ingest_seq))::VARCHAR))) AS filled_fields
    FROM stored)
SELECT first_seq AS ingest_seq, copies, Transaction_ID, Customer_ID, Order_Status, Total_Amount
FROM (SELECT * EXCLUDE (ingest_seq), min(ingest_seq) AS first_seq, count(*) AS copies FROM counted GROUP BY ALL)
WHERE filled_fields > 0
