-- uses: split_lines
SELECT 'sales' AS target, customer_id, country, date, product_id FROM split_lines
UNION ALL BY NAME
SELECT 'products' AS target, product_id, quantity, price, category FROM split_lines
