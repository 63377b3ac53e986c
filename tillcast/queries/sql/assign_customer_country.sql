-- All columns but the drawn country.
SELECT DISTINCT customer_id FROM purchase_lines WHERE customer_id IS NOT NULL
