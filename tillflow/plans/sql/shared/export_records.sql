-- The typed records of the exports, with their day of sale.
SELECT line_id,
       numbers[1] AS Transaction_ID,
       numbers[2] AS Customer_ID,
       cells[3] AS Name,
       cells[4] AS Email,
       numbers[5] AS Phone,
       cells[6] AS Address,
       cells[7] AS City,
       cells[8] AS State,
       numbers[9] AS Zipcode,
       cells[10] AS Country,
       numbers[11] AS Age,
       cells[12] AS Gender,
       cells[13] AS Income,
       cells[14] AS Customer_Segment,
       cells[15] AS Date,
       numbers[16] AS Year,
       cells[17] AS Month,
       cells[18] AS Time,
       numbers[19] AS Total_Purchases,
       numbers[20] AS Amount,
       numbers[21] AS Total_Amount,
       cells[22] AS Product_Category,
       cells[23] AS Product_Brand,
       cells[24] AS Product_Type,
       cells[25] AS Feedback,
       cells[26] AS Shipping_Method,
       cells[27] AS Payment_Method,
       cells[28] AS Order_Status,
       numbers[29] AS Ratings,
       cells[30] AS products,
       CASE WHEN regexp_full_match(cells[15], '\d\d?/\d\d?/\d{4}') AND cells[15] NOT LIKE '%/0000'
            THEN try_strptime(cells[15], '%m/%d/%Y')::DATE END AS day
FROM export_cells
