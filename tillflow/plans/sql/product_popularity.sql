SELECT *, (row_number() OVER (ORDER BY round(total_sales, 4) DESC, product))::INT AS rank
FROM (SELECT Product_Type AS product, coalesce(sum(Total_Amount), 0) AS total_sales FROM stored GROUP BY 1)
WHERE product IS NOT NULL
