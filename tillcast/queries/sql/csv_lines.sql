-- The well-formed CSV records whose numbers are numbers, in the purchase columns.
-- uses: csv_fields
SELECT file_path,
       max(as_bigint) FILTER (name = 'customer_id') AS customer_id,
       max(value) FILTER (name = 'country') AS country,
       max(value) FILTER (name = 'date') AS date,
       max(as_bigint) FILTER (name = 'product_id') AS product_id,
       max(as_bigint) FILTER (name = 'quantity') AS quantity,
       max(as_double) FILTER (name = 'price') AS price,
       max(value) FILTER (name IN ('product_category', 'category')) AS category,
       count(fault) > 0 AS too_long
FROM csv_fields
GROUP BY file_path, record_id
HAVING count(*) FILTER (fault = 'bad_number') = 0
