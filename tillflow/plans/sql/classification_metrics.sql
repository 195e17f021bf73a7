WITH labelled AS (SELECT * FROM filled WHERE Payment_Method IS NOT NULL),
guesses AS (
    SELECT Customer_Segment, Shipping_Method, Income, Payment_Method AS guess
    FROM labelled GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY Customer_Segment, Shipping_Method, Income ORDER BY count(*) DESC, Payment_Method) = 1),
scored AS (SELECT * FROM labelled JOIN guesses USING (Customer_Segment, Shipping_Method, Income)),
methods AS (
    SELECT Payment_Method, count(*) AS actual_rows,
           (SELECT count(*) FROM scored other WHERE other.guess = scored.Payment_Method) AS predicted_rows,
           count(*) FILTER (guess = Payment_Method) AS correct_rows
    FROM scored GROUP BY Payment_Method)
SELECT *, 2 * correct_rows / (actual_rows + predicted_rows) AS method_f1,
       sum(correct_rows) OVER () / sum(actual_rows) OVER () AS accuracy,
       sum(method_f1 * actual_rows) OVER () / sum(actual_rows) OVER () AS f1
FROM methods
