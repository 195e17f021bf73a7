-- Each model category's labels, numbered from 0 by falling frequency.
SELECT column_name, label,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1)::INT AS label_index,
       count(*) AS row_count
FROM filled UNPIVOT (label FOR column_name IN (
    Customer_Segment, Shipping_Method, Income, Gender, Product_Category, Product_Type, Payment_Method))
GROUP BY column_name, label
