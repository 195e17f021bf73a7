SELECT Order_Status, count(*) AS "Count", (row_number() OVER (ORDER BY count(*) DESC, Order_Status))::INT AS rank
FROM stored
WHERE Order_Status IS NOT NULL
GROUP BY Order_Status
