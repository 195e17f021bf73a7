WITH days AS (
    SELECT row_number() OVER (ORDER BY day) AS place, day::VARCHAR AS label,
           coalesce(sum(Total_Amount), 0) AS total, avg(Total_Amount) AS mean
    FROM stored WHERE day IS NOT NULL GROUP BY day),
bars AS (
    SELECT 'product_popularity' AS report, NULL AS id, Product_Type AS label,
           coalesce(sum(Total_Amount), 0) AS value
    FROM stored GROUP BY Product_Type
    UNION ALL
    SELECT 'top_customers', Customer_ID, Name, coalesce(sum(Total_Amount), 0)
    FROM stored WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID, Name
    UNION ALL
    SELECT 'order_status', NULL, Order_Status, count(*) FROM stored GROUP BY Order_Status),
points AS (
    SELECT report, row_number() OVER (PARTITION BY report ORDER BY round(value, 4) DESC, id, label) AS place,
           label, value
    FROM bars WHERE label IS NOT NULL QUALIFY report <> 'top_customers' OR place <= 10
    UNION ALL
    SELECT 'daily_sales', place, label, total FROM days
    UNION ALL
    SELECT 'avg_order_value', place, label, mean FROM days
    UNION ALL
    SELECT 'latest', row_number() OVER (ORDER BY ingest_seq DESC) AS place, Name, Amount
    FROM stored QUALIFY place <= 20)
SELECT report, place::INT AS position, label, value,
       CASE WHEN report = 'top_customers' THEN round(value::DECIMAL(38, 4), 2)::VARCHAR END AS shown
FROM points
