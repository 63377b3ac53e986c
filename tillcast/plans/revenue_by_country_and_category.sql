-- Spark SQL: lines, customers and revenue per country and category of the refined layer.
USE IDENTIFIER(:namespace);

-- A key on m sales and n products counts m times n lines. Totalling the products first gives
-- those figures without making the pairs. A key can then be hot only among the sales, which is
-- the kind of skew that adaptive execution splits.
WITH product_totals AS (
    SELECT product_id, category, count(*) AS lines, sum(nanvl(price, 0)) AS revenue
    FROM products
    GROUP BY product_id, category
)
SELECT
    sales.country,
    product_totals.category,
    sum(product_totals.lines) AS line_count,
    count(DISTINCT sales.customer_id) AS customers,
    coalesce(sum(product_totals.revenue), 0) AS revenue
FROM sales
JOIN product_totals USING (product_id)
GROUP BY sales.country, product_totals.category;
