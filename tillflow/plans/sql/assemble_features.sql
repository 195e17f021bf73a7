WITH segments AS (
    SELECT Customer_Segment, row_number() OVER (ORDER BY count(*) DESC, Customer_Segment) - 1 AS place
    FROM stored WHERE Customer_Segment IS NOT NULL GROUP BY Customer_Segment)
SELECT ingest_seq,
       [Age, Total_Purchases, Ratings, coalesce(place, (SELECT count(*) FROM segments))]::DOUBLE[] AS features,
       Total_Amount AS label
FROM stored LEFT JOIN segments USING (Customer_Segment)
WHERE Age + Total_Purchases + Ratings IS NOT NULL
