SELECT *, (row_number() OVER (ORDER BY round(total_sales, 4) DESC, product))::INT AS rank
FROM (
    SELECT Product_Type AS product, count(*) AS row_count, coalesce(sum(Total_Amount), 0) AS total_sales
    FROM decoded_messages WHERE Product_Type IS NOT NULL GROUP BY 1)
