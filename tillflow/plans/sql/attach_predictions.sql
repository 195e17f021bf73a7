SELECT topic_partition, topic_offset, Transaction_ID, Age, Gender, Product_Category, prediction
FROM decoded_messages
LEFT JOIN (SELECT Age, Gender, Product_Category, avg(Total_Amount) AS prediction FROM stored GROUP BY 1, 2, 3)
    USING (Age, Gender, Product_Category)
