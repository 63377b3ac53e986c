SELECT category AS product_category, count(*) AS line_count,
       (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS position
FROM refined_products
WHERE category IS NOT NULL
GROUP BY category
