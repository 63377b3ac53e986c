SELECT country, category, count(*) AS line_count, count(DISTINCT customer_id) AS customers,
       coalesce(fsum(if(isnan(price), NULL, price)), 0) AS revenue
FROM refined_sales
JOIN refined_products USING (product_id)
GROUP BY country, category
