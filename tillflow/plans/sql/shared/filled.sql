-- The store with defaults in place of missing model inputs.
SELECT * REPLACE (
           CASE WHEN isfinite(Age) THEN Age ELSE 0 END AS Age,
           CASE WHEN isfinite(Total_Purchases) THEN Total_Purchases ELSE 0 END AS Total_Purchases,
           CASE WHEN isfinite(Ratings) THEN Ratings ELSE 0 END AS Ratings,
           CASE WHEN isfinite(Total_Amount) THEN Total_Amount ELSE 0 END AS Total_Amount,
           coalesce(Gender, 'Unknown') AS Gender,
           coalesce(Income, 'Unknown') AS Income,
           coalesce(Product_Category, 'Unknown') AS Product_Category,
           coalesce(Product_Brand, 'Unknown') AS Product_Brand,
           coalesce(Product_Type, 'Unknown') AS Product_Type,
           coalesce(Shipping_Method, 'Unknown') AS Shipping_Method,
           coalesce(Customer_Segment, 'Unknown') AS Customer_Segment)
FROM retail_transactions
