-- uses: purchases
WITH before AS (
    SELECT customer_id, count(*) AS source_lines, coalesce(sum(price), 0)::DOUBLE AS source_spend,
           count(product_id) AS keyed_lines
    FROM purchases
    GROUP BY customer_id
),
after AS (
    SELECT sale.customer_id, count(*) AS pairs, sum(product.price) AS spend
    FROM purchases AS sale
    JOIN purchases AS product USING (product_id)
    GROUP BY sale.customer_id
)
SELECT before.customer_id, source_lines, source_spend, coalesce(pairs, 0) AS extract_lines,
       coalesce(spend, 0)::DOUBLE AS extract_spend
FROM before
LEFT JOIN after ON before.customer_id IS NOT DISTINCT FROM after.customer_id
WHERE keyed_lines < source_lines OR pairs > keyed_lines
