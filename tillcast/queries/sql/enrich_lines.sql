-- uses: readable_days
SELECT customer_id, day AS date, quantity, product_id, if(isnan(price), NULL, price) AS price,
       category AS product_category, customer_countries.country
FROM refined_sales
LEFT JOIN refined_products USING (product_id)
LEFT JOIN customer_countries USING (customer_id)
LEFT JOIN readable_days USING (date)
