WITH chosen AS (
    SELECT task, host,
           CASE host
               WHEN 's3' THEN nullif(bucket_name, '') || '/' || nullif(object_name, '')
               WHEN 'gsheet' THEN nullif(spread_sheet_id, '') || '/' || nullif(worksheet_name, '')
           END AS destination
    FROM export_targets
    QUALIFY row_number() OVER (PARTITION BY task ORDER BY entry_no) = 1
)
SELECT task, host,
       CASE WHEN destination IS NOT NULL THEN 'written'
            WHEN host IN ('s3', 'gsheet') THEN 'missing_name'
            ELSE 'unknown_host' END AS status,
       destination,
       CASE WHEN destination IS NOT NULL
            THEN (SELECT count(*) FROM refined_sales JOIN refined_products USING (product_id))
       END AS rows_written
FROM chosen
