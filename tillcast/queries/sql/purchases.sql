-- All purchase lines with their day, null if unreadable, and their price as an exact decimal.
-- uses: readable_days
SELECT customer_id, country, day, product_id, quantity, product_category,
       TRY_CAST(price AS DECIMAL(18, 4)) AS price
FROM purchase_lines
LEFT JOIN readable_days USING (date)
