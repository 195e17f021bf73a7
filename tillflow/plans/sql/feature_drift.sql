WITH sides AS (
    SELECT 'train' AS side, Customer_Segment, Shipping_Method, Income, Gender, Product_Category, Product_Type
    FROM stored
    UNION ALL
    SELECT 'live', Customer_Segment, Shipping_Method, Income, Gender, Product_Category, Product_Type
    FROM decoded_messages),
counts AS (
    SELECT feature, coalesce(value, 'Unknown') AS label,
           count(*) FILTER (side = 'train') AS train_rows, count(*) FILTER (side = 'live') AS live_rows
    FROM sides UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (side))))
    GROUP BY 1, 2),
shares AS (
    SELECT *, train_rows / nullif((SELECT count(*) FROM retail_transactions), 0) AS train_share,
           live_rows / nullif((SELECT count(*) FROM retail_messages), 0) AS live_share
    FROM counts)
SELECT *, train_rows = 0 AS unseen, sum(abs(train_share - live_share)) OVER (PARTITION BY feature) / 2 AS drift
FROM shares
