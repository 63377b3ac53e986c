-- uses: missing_markers
SELECT customer_id, if(date IN (FROM missing_markers), NULL, date) AS date, quantity,
       if(isnan(price), NULL, price) AS price
FROM refined_sales
JOIN refined_products USING (product_id)
