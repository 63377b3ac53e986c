SELECT customer_id, date, quantity, if(isnan(price), NULL, price) AS price
FROM refined_sales
JOIN refined_products USING (product_id)
