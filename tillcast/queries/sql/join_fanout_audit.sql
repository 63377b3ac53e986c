WITH sales AS (SELECT product_id, count(*) AS n FROM refined_sales GROUP BY product_id),
products AS (SELECT product_id, count(*) AS n FROM refined_products GROUP BY product_id),
both_sides AS (
    SELECT coalesce(sales.product_id, products.product_id) AS product_id,
           coalesce(sales.n, 0) AS sales_rows, coalesce(products.n, 0) AS product_rows
    FROM sales
    FULL JOIN products ON sales.product_id IS NOT DISTINCT FROM products.product_id
)
SELECT *, if(product_id IS NULL, 0, sales_rows * product_rows) AS extract_rows,
       CASE WHEN product_id IS NULL THEN 'null_key'
            WHEN product_rows = 0 THEN 'no_product'
            WHEN sales_rows = 0 THEN 'no_sale'
            ELSE 'multiplied' END AS finding
FROM both_sides
WHERE product_id IS NULL OR sales_rows <> 1 OR product_rows <> 1
