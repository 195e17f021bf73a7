SELECT target, count(*) AS row_count, sqrt(avg((label - prediction) ^ 2)) AS rmse,
       1 - avg((label - prediction) ^ 2) / nullif(var_pop(label), 0) AS r2
FROM (
    SELECT 'revenue' AS target, Total_Amount AS label,
           avg(Total_Amount) OVER (PARTITION BY Total_Purchases) AS prediction
    FROM filled
    UNION ALL
    SELECT 'ratings', Ratings, avg(Ratings) OVER (PARTITION BY Product_Type) FROM filled)
GROUP BY target
