WITH kept AS (
    SELECT Transaction_ID, Customer_ID, Date, Order_Status, Total_Amount
    FROM stored WHERE Transaction_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY ingest_seq DESC) = 1),
sent AS (
    SELECT Transaction_ID, Customer_ID, Date, Order_Status, Total_Amount
    FROM decoded_messages WHERE Transaction_ID IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY Transaction_ID ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC) = 1)
SELECT *, 'kept' AS action FROM kept ANTI JOIN sent USING (Transaction_ID)
UNION ALL
SELECT *, 'updated' FROM sent SEMI JOIN kept USING (Transaction_ID)
UNION ALL
SELECT *, 'inserted' FROM sent ANTI JOIN kept USING (Transaction_ID)
