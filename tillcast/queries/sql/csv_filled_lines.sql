-- The typed CSV records with zero for every missing value.
-- uses: csv_lines
SELECT file_path, too_long,
       coalesce(customer_id, 0) AS customer_id, coalesce(country, '0') AS country,
       coalesce(date, '0') AS date, coalesce(product_id, 0) AS product_id,
       coalesce(quantity, 0) AS quantity, coalesce(price, 0) AS price,
       coalesce(category, '0') AS category
FROM csv_lines
