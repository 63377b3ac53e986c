-- uses: csv_fields
WITH faults AS (
    SELECT record_id, fault, name
    FROM csv_fields
    WHERE fault IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY fault = 'too_long', place) = 1
)
SELECT record_id, file_path, coalesce(fault, 'malformed') AS reason, name AS column_name,
       record_text
FROM csv_parsed_records
LEFT JOIN faults USING (record_id)
WHERE file_path IN ('data/original_data.csv', 'data/sales.csv', 'data/products.csv')
  AND (malformed OR fault IS NOT NULL)
