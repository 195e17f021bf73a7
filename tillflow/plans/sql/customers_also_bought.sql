WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS buyers
    FROM (SELECT DISTINCT Customer_ID, Product_Type AS product FROM stored)
    WHERE Customer_ID IS NOT NULL AND product IS NOT NULL),
pairs AS (
    SELECT a.product, b.product AS also_bought, count(*) AS shared_buyers,
           count(*) / (a.buyers + b.buyers - count(*)) AS similarity
    FROM bought a JOIN bought b ON a.Customer_ID = b.Customer_ID AND a.product <> b.product
    GROUP BY a.product, b.product, a.buyers, b.buyers)
SELECT product, (row_number() OVER (PARTITION BY product ORDER BY similarity DESC, also_bought))::INTEGER AS rank,
       also_bought, shared_buyers, similarity
FROM pairs
QUALIFY rank <= 5
