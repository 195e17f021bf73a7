-- The store with non-finite numbers as nulls, and each row's day of sale.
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
           CASE WHEN isfinite(Ratings) THEN Ratings END AS Ratings),
       CASE WHEN regexp_full_match(Date, '\d\d?/\d\d?/\d{4}') AND Date NOT LIKE '%/0000'
            THEN try_strptime(Date, '%m/%d/%Y')::DATE END AS day
FROM retail_transactions
