-- The records of the purchase file that are split into a sale and a product.
-- uses: csv_filled_lines
SELECT * FROM csv_filled_lines WHERE file_path = 'data/original_data.csv'
