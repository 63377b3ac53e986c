WITH known AS (
    SELECT column_name, value::VARCHAR AS value, value = 0 AS is_zero,
           value NOT BETWEEN -2147483648 AND 2147483647 AS is_oversize
    FROM purchase_lines UNPIVOT (value FOR column_name IN (customer_id, product_id, quantity))
    UNION ALL
    SELECT column_name, value, value = '0', length(value) > 255
    FROM purchase_lines UNPIVOT (value FOR column_name IN (country, date, product_category))
    UNION ALL
    SELECT 'price', if(price = 0, '0', price::VARCHAR), price = 0, false
    FROM purchase_lines
    WHERE NOT isnan(price)
)
SELECT column_name, (SELECT count(*) FROM purchase_lines) AS row_count,
       (SELECT count(*) FROM purchase_lines) - count(value) AS missing_values,
       count(*) FILTER (is_zero) AS zero_values, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (is_oversize) AS oversize_values
FROM (SELECT column_name FROM (DESCRIBE purchase_lines))
LEFT JOIN known USING (column_name)
GROUP BY column_name
