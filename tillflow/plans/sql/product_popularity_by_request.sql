SELECT *, (row_number() OVER (PARTITION BY request_id ORDER BY round(total_sales, 4) DESC, product))::INT AS rank
FROM (
    SELECT request_id, Product_Type AS product, coalesce(sum(Total_Amount), 0) AS total_sales
    FROM chart_requests JOIN stored ON NOT ranged OR day BETWEEN first_day AND last_day
    WHERE route = 'product_popularity' AND Product_Type IS NOT NULL
    GROUP BY request_id, Product_Type)
