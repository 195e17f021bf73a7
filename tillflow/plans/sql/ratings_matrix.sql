WITH rated AS (
    SELECT ingest_seq, Ratings AS rating, Customer_ID, Product_Type AS product
    FROM filled WHERE isfinite(Customer_ID)),
users AS (
    SELECT Customer_ID,
           row_number() OVER (ORDER BY count(*) DESC, Customer_ID::DECIMAL(38, 6)::VARCHAR) - 1 AS place
    FROM rated GROUP BY Customer_ID),
items AS (
    SELECT product, row_number() OVER (ORDER BY count(*) DESC, product) - 1 AS place FROM rated GROUP BY product)
SELECT ingest_seq, users.place::INT AS user_index, items.place::INT AS item_index, rating, Customer_ID, product
FROM rated JOIN users USING (Customer_ID) JOIN items USING (product)
