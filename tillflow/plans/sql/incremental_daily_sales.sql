SELECT day AS Date, count(*) AS row_count, coalesce(sum(Total_Amount), 0) AS Total_Amount,
       avg(Total_Amount) AS Avg_Order_Value,
       CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'updated' ELSE 'inserted' END AS action
FROM (SELECT *, 2 * ingest_seq <= min(ingest_seq) OVER () + max(ingest_seq) OVER () AS early FROM stored)
WHERE day IS NOT NULL
GROUP BY day
