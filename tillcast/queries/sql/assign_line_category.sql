-- All columns but the drawn category.
SELECT product_id, if(isnan(price), NULL, price) AS price FROM purchase_lines
