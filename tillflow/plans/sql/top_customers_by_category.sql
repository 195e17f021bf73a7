SELECT Product_Category,
       (row_number() OVER (
           PARTITION BY Product_Category ORDER BY round(Total_Amount, 4) DESC, Customer_ID, Name))::INT AS rank,
       Customer_ID, Name, Total_Amount
FROM (
    SELECT Product_Category, Customer_ID, Name, coalesce(sum(Total_Amount), 0) AS Total_Amount
    FROM stored GROUP BY 1, 2, 3)
WHERE Product_Category IS NOT NULL AND Customer_ID IS NOT NULL AND Name IS NOT NULL
QUALIFY rank <= 10
