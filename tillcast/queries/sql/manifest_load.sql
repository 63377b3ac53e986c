-- uses: csv_schema_inference
WITH entries AS (
    SELECT task, entry_no, prefix_filename AS table_name, file_path,
           min(entry_no) FILTER (file_path IS NULL) OVER (PARTITION BY task) AS first_missing
    FROM load_manifest
    LEFT JOIN csv_files ON file_path = dirpath || prefix_filename || '.' || file_extension
),
layouts AS (
    SELECT file_path, string_agg(column_name || ' ' || sql_type, ', ' ORDER BY position) AS ddl
    FROM csv_schema_inference
    GROUP BY file_path
),
long_records AS (
    SELECT record_id
    FROM csv_fields
    JOIN csv_schema_inference USING (file_path)
    WHERE name = column_name AND sql_type = 'VARCHAR(255)' AND length(value) > 255
),
loads AS (
    SELECT file_path, ddl, count(record_id) AS records,
           count(*) FILTER (malformed OR record_id IN (FROM long_records)) AS rejected_rows
    FROM layouts
    LEFT JOIN csv_parsed_records USING (file_path)
    GROUP BY file_path, ddl
)
SELECT task, entry_no, table_name,
       CASE WHEN entry_no = first_missing THEN 'missing'
            WHEN entry_no > first_missing THEN 'skipped'
            ELSE 'loaded' END AS status,
       ddl, records - rejected_rows AS stored_rows, rejected_rows
FROM entries
LEFT JOIN loads
    ON loads.file_path = entries.file_path AND coalesce(entry_no < first_missing, true)
