SELECT CASE grouping(sale_month, Product_Category, Product_Type)
           WHEN 0 THEN 'product' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       sale_month, Product_Category, Product_Type, count(*) AS row_count,
       coalesce(sum(Total_Amount), 0) AS Total_Amount, avg(Total_Amount) AS Avg_Order_Value
FROM (
    SELECT left(day::VARCHAR, 7) AS sale_month, coalesce(Product_Category, 'Unknown') AS Product_Category,
           coalesce(Product_Type, 'Unknown') AS Product_Type, Total_Amount
    FROM stored WHERE day IS NOT NULL)
GROUP BY ROLLUP (sale_month, Product_Category, Product_Type)
HAVING count(*) > 0
