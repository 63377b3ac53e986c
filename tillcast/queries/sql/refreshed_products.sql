-- The products that a full refresh stores.
-- uses: split_lines
SELECT product_id, quantity, price, category FROM split_lines WHERE length(category) <= 255
