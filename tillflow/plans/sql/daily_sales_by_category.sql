SELECT Product_Category, day AS Date, count(*) AS row_count, coalesce(sum(Total_Amount), 0) AS Total_Amount,
       avg(Total_Amount) AS Avg_Order_Value
FROM stored
WHERE day IS NOT NULL AND Product_Category IS NOT NULL
GROUP BY Product_Category, day
