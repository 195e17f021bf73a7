SELECT ingest_seq, day AS sale_date, Customer_ID, Product_Type AS product, products AS product_name, Total_Amount
FROM stored
WHERE day BETWEEN '2024-01-01' AND '2024-06-30' AND Product_Category = 'Home Decor' AND Product_Type = 'Lamps'
