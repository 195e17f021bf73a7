SELECT coalesce(left(day::VARCHAR, 7), 'unknown') AS sale_month, count(*) AS row_count,
       min(day) AS first_day, max(day) AS last_day, max(ingest_seq) AS last_ingest_seq,
       coalesce(sum(Total_Amount), 0) AS Total_Amount
FROM stored
GROUP BY sale_month
