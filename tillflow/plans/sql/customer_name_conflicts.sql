SELECT Customer_ID, count(*) AS name_count, sum(name_rows)::BIGINT AS row_count,
       first(Name ORDER BY name_rows DESC, Name) AS main_name, sum(spent) AS Total_Amount,
       first(spent ORDER BY name_rows DESC, Name) AS main_name_amount
FROM (
    SELECT Customer_ID, Name, count(*) AS name_rows, coalesce(sum(Total_Amount), 0) AS spent
    FROM stored WHERE Customer_ID IS NOT NULL AND Name IS NOT NULL GROUP BY 1, 2)
GROUP BY Customer_ID
HAVING count(*) > 1
