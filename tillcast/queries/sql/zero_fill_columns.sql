SELECT customer_id, coalesce(country, '0') AS country, date, product_id,
       coalesce(quantity, 0) AS quantity, coalesce(if(isnan(price), NULL, price), 0) AS price,
       coalesce(product_category, '0') AS product_category
FROM purchase_lines
