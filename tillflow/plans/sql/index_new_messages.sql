WITH segments AS (SELECT * FROM label_indexes WHERE column_name = 'Customer_Segment'),
shipping AS (SELECT * FROM label_indexes WHERE column_name = 'Shipping_Method'),
kinds AS (SELECT * FROM label_indexes WHERE column_name = 'Product_Type')
SELECT topic_partition, topic_offset,
       coalesce(segments.label_index, (SELECT count(*) FROM segments))::INT AS segment_index,
       coalesce(shipping.label_index, (SELECT count(*) FROM shipping))::INT AS shipping_index,
       coalesce(kinds.label_index, (SELECT count(*) FROM kinds))::INT AS product_index,
       kinds.label AS product
FROM decoded_messages
LEFT JOIN segments ON segments.label = coalesce(Customer_Segment, 'Unknown')
LEFT JOIN shipping ON shipping.label = coalesce(Shipping_Method, 'Unknown')
LEFT JOIN kinds ON kinds.label = coalesce(Product_Type, 'Unknown')
