WITH favourites AS (
    SELECT Customer_ID, Product_Type AS favourite
    FROM stored WHERE Product_Type IS NOT NULL GROUP BY Customer_ID, Product_Type
    QUALIFY row_number() OVER (PARTITION BY Customer_ID ORDER BY count(*) DESC, Product_Type) = 1)
SELECT Customer_ID, arg_max(Name, ingest_seq) AS Name, arg_max(Customer_Segment, ingest_seq) AS Customer_Segment,
       count(*) AS row_count, coalesce(sum(Total_Amount), 0) AS Total_Amount,
       avg(Total_Amount) AS Avg_Order_Value, avg(Ratings) AS avg_rating,
       min(day) AS first_day, max(day) AS last_day, any_value(favourite) AS favourite_product
FROM stored LEFT JOIN favourites USING (Customer_ID)
WHERE Customer_ID IS NOT NULL
GROUP BY Customer_ID
