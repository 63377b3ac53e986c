-- uses: purchases
WITH ordered AS (
    SELECT *,
           row_number() OVER (
               ORDER BY day, product_id, quantity, price, product_category, country
           ) AS place
    FROM purchases
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, arg_min(day, place) AS date, arg_min(quantity, place) AS quantity,
       arg_min(product_id, place) AS product_id, arg_min(price, place)::DOUBLE AS price,
       arg_min(product_category, place) AS product_category, arg_min(country, place) AS country
FROM ordered
GROUP BY customer_id
