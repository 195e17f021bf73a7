-- Every message with its record fields, its day of sale, and whether all of the fields are null.
WITH texts AS (SELECT *, try(decode(payload)) AS content FROM retail_messages),
bodies AS (SELECT *, CASE WHEN json_valid(content) THEN content END AS body FROM texts),
fields AS (
    SELECT topic_partition, topic_offset, sent_at, payload,
           try_cast((body -> 'Transaction_ID')::VARCHAR AS DOUBLE) AS Transaction_ID,
           try_cast((body -> 'Customer_ID')::VARCHAR AS DOUBLE) AS Customer_ID,
           CASE WHEN (body -> 'Name')::VARCHAR <> 'NaN' THEN body ->> 'Name' END AS Name,
           CASE WHEN (body -> 'Email')::VARCHAR <> 'NaN' THEN body ->> 'Email' END AS Email,
           try_cast((body -> 'Phone')::VARCHAR AS DOUBLE) AS Phone,
           CASE WHEN (body -> 'Address')::VARCHAR <> 'NaN' THEN body ->> 'Address' END AS Address,
           CASE WHEN (body -> 'City')::VARCHAR <> 'NaN' THEN body ->> 'City' END AS City,
           CASE WHEN (body -> 'State')::VARCHAR <> 'NaN' THEN body ->> 'State' END AS State,
           try_cast((body -> 'Zipcode')::VARCHAR AS DOUBLE) AS Zipcode,
           CASE WHEN (body -> 'Country')::VARCHAR <> 'NaN' THEN body ->> 'Country' END AS Country,
           try_cast((body -> 'Age')::VARCHAR AS DOUBLE) AS Age,
           CASE WHEN (body -> 'Gender')::VARCHAR <> 'NaN' THEN body ->> 'Gender' END AS Gender,
           CASE WHEN (body -> 'Income')::VARCHAR <> 'NaN' THEN body ->> 'Income' END AS Income,
           CASE WHEN (body -> 'Customer_Segment')::VARCHAR <> 'NaN' THEN body ->> 'Customer_Segment' END AS Customer_Segment,
           CASE WHEN (body -> 'Date')::VARCHAR <> 'NaN' THEN body ->> 'Date' END AS Date,
           try_cast((body -> 'Year')::VARCHAR AS DOUBLE) AS Year,
           CASE WHEN (body -> 'Month')::VARCHAR <> 'NaN' THEN body ->> 'Month' END AS Month,
           CASE WHEN (body -> 'Time')::VARCHAR <> 'NaN' THEN body ->> 'Time' END AS Time,
           try_cast((body -> 'Total_Purchases')::VARCHAR AS DOUBLE) AS Total_Purchases,
           try_cast((body -> 'Amount')::VARCHAR AS DOUBLE) AS Amount,
           try_cast((body -> 'Total_Amount')::VARCHAR AS DOUBLE) AS Total_Amount,
           CASE WHEN (body -> 'Product_Category')::VARCHAR <> 'NaN' THEN body ->> 'Product_Category' END AS Product_Category,
           CASE WHEN (body -> 'Product_Brand')::VARCHAR <> 'NaN' THEN body ->> 'Product_Brand' END AS Product_Brand,
           CASE WHEN (body -> 'Product_Type')::VARCHAR <> 'NaN' THEN body ->> 'Product_Type' END AS Product_Type,
           CASE WHEN (body -> 'Feedback')::VARCHAR <> 'NaN' THEN body ->> 'Feedback' END AS Feedback,
           CASE WHEN (body -> 'Shipping_Method')::VARCHAR <> 'NaN' THEN body ->> 'Shipping_Method' END AS Shipping_Method,
           CASE WHEN (body -> 'Payment_Method')::VARCHAR <> 'NaN' THEN body ->> 'Payment_Method' END AS Payment_Method,
           CASE WHEN (body -> 'Order_Status')::VARCHAR <> 'NaN' THEN body ->> 'Order_Status' END AS Order_Status,
           try_cast((body -> 'Ratings')::VARCHAR AS DOUBLE) AS Ratings,
           CASE WHEN (body -> 'products')::VARCHAR <> 'NaN' THEN body ->> 'products' END AS products
    FROM bodies),
records AS (
    SELECT * REPLACE (
           CASE WHEN isfinite(Transaction_ID) THEN Transaction_ID END AS Transaction_ID,
           CASE WHEN isfinite(Customer_ID) THEN Customer_ID END AS Customer_ID,
           CASE WHEN isfinite(Phone) THEN Phone END AS Phone,
           CASE WHEN isfinite(Zipcode) THEN Zipcode END AS Zipcode,
           CASE WHEN isfinite(Age) THEN Age END AS Age,
           CASE WHEN isfinite(Year) THEN Year END AS Year,
           CASE WHEN isfinite(Total_Purchases) THEN Total_Purchases END AS Total_Purchases,
           CASE WHEN isfinite(Amount) THEN Amount END AS Amount,
           CASE WHEN isfinite(Total_Amount) THEN Total_Amount END AS Total_Amount,
           CASE WHEN isfinite(Ratings) THEN Ratings END AS Ratings)
    FROM fields),
counted AS (
    SELECT *, list_count(list_value(
        UNPACK(COLUMNS(* EXCLUDE (topic_partition, topic_offset, sent_at, payload))::VARCHAR))) AS filled_fields
    FROM records)
SELECT * EXCLUDE (filled_fields),
       CASE WHEN regexp_full_match(Date, '\d\d?/\d\d?/\d{4}') AND Date NOT LIKE '%/0000'
            THEN try_strptime(Date, '%m/%d/%Y')::DATE END AS day,
       filled_fields = 0 AS blank
FROM counted
