-- uses: csv_filled_lines
SELECT 'sales' AS table_name, customer_id, country, date, product_id
FROM csv_filled_lines
WHERE file_path = 'data/sales.csv' AND NOT too_long
UNION ALL BY NAME
SELECT 'products' AS table_name, product_id, quantity, price, category
FROM csv_filled_lines
WHERE file_path = 'data/products.csv' AND NOT too_long
