SELECT DISTINCT ON (payload) Transaction_ID, Customer_ID, Date, Time, Order_Status, Total_Amount
FROM decoded_messages
WHERE NOT blank
