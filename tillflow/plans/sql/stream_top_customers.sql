SELECT (row_number() OVER (ORDER BY round(Total_Amount, 4) DESC, Customer_ID, Name))::INT AS rank, *
FROM (
    SELECT Customer_ID, Name, coalesce(sum(Total_Amount), 0) AS Total_Amount
    FROM decoded_messages WHERE Customer_ID IS NOT NULL AND Name IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 10
