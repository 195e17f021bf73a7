SELECT day AS Date, avg(Total_Amount) AS Avg_Order_Value
FROM stored
WHERE day IS NOT NULL
GROUP BY day
