-- Every stored row with the six coordinates that it is clustered by.
SELECT ingest_seq, Customer_Segment, Income, Payment_Method,
       [s.label_index, m.label_index, i.label_index, g.label_index, Total_Amount, Age]::DOUBLE[] AS features
FROM filled
JOIN label_indexes s ON s.column_name = 'Customer_Segment' AND s.label = Customer_Segment
JOIN label_indexes m ON m.column_name = 'Shipping_Method' AND m.label = Shipping_Method
JOIN label_indexes i ON i.column_name = 'Income' AND i.label = Income
JOIN label_indexes g ON g.column_name = 'Gender' AND g.label = Gender
