WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY began ORDER BY round(total_sales, 4) DESC, product))::INT AS rank
    FROM (
        SELECT date_trunc('month', day) AS began, Product_Type AS product,
               coalesce(sum(Total_Amount), 0) AS total_sales
        FROM stored WHERE day IS NOT NULL AND Product_Type IS NOT NULL GROUP BY 1, 2))
SELECT left(this.began::VARCHAR, 7) AS sale_month, this.product, this.rank, this.total_sales,
       earlier.rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier ON earlier.product = this.product AND earlier.began + INTERVAL 1 MONTH = this.began
WHERE this.rank <= 5
