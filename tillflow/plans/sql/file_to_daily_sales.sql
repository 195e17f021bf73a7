SELECT day AS Date, count(*) AS row_count, coalesce(sum(Total_Amount), 0) AS Total_Amount
FROM export_records
WHERE day IS NOT NULL
GROUP BY day
