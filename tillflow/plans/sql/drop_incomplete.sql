WITH numbers AS (SELECT ingest_seq, Age, Total_Purchases, Ratings, Total_Amount FROM stored)
SELECT 'segments' AS training_set, * FROM numbers WHERE Total_Amount + Age IS NOT NULL
UNION ALL
SELECT 'revenue', * FROM numbers WHERE Age + Total_Purchases + Ratings IS NOT NULL
UNION ALL
SELECT 'recommender', * FROM numbers WHERE Ratings IS NOT NULL
