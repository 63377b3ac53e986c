-- uses: split_lines
SELECT customer_id, country, date, product_id, quantity, price, category AS product_category
FROM split_lines
WHERE NOT too_long
