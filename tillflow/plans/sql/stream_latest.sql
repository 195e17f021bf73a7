SELECT (row_number() OVER (ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC))::INT AS position,
       topic_partition, topic_offset, sent_at,
       Transaction_ID, Customer_ID, Name, Product_Category, Amount, Ratings, Order_Status
FROM decoded_messages
QUALIFY position <= 20
