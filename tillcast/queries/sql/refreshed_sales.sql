-- The sales that a full refresh stores.
-- uses: split_lines
SELECT customer_id, country, date, product_id
FROM split_lines
WHERE length(country) <= 255 AND length(date) <= 255
