SELECT request_id, day AS Date, coalesce(sum(Total_Amount), 0) AS Total_Amount
FROM chart_requests
JOIN stored ON (NOT ranged OR day BETWEEN first_day AND last_day) AND (category = '' OR category = Product_Type)
WHERE route = 'historical_sales' AND day IS NOT NULL
GROUP BY request_id, day
