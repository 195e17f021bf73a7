SELECT Order_Status, count(*) AS "Count", count(Transaction_ID) FILTER (newness = 1) AS current_orders
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY Transaction_ID ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC) AS newness
    FROM decoded_messages WHERE Order_Status IS NOT NULL)
GROUP BY Order_Status
