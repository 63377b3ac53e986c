-- uses: missing_markers
SELECT customer_id,
       if(country IN (FROM missing_markers), NULL, country) AS country,
       if(date IN (FROM missing_markers), NULL, date) AS date,
       product_id, quantity, if(isnan(price), NULL, price) AS price,
       if(product_category IN (FROM missing_markers), NULL, product_category) AS product_category
FROM purchase_lines
