SELECT day AS Date, count(*) AS row_count, coalesce(sum(Total_Amount), 0) AS Total_Amount,
       avg(Total_Amount) AS Avg_Order_Value
FROM decoded_messages
WHERE day IS NOT NULL
GROUP BY day
