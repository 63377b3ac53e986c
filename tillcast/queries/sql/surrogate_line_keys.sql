-- All columns but the new key.
SELECT customer_id, date, quantity, if(isnan(price), NULL, price) AS price FROM purchase_lines
