SELECT day AS Date, coalesce(sum(Total_Amount), 0) AS Total_Amount
FROM stored
WHERE day IS NOT NULL
GROUP BY day
