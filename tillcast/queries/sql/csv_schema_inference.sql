-- uses: csv_fields
WITH headers AS (
    SELECT file_path, unnest(string_split(header_text, ',')) AS name,
           generate_subscripts(string_split(header_text, ','), 1) AS place
    FROM csv_files
)
SELECT file_path,
       (row_number() OVER (PARTITION BY file_path ORDER BY place))::INT AS position,
       name AS column_name,
       CASE WHEN count(record_id) = 0 THEN 'VARCHAR(255)'
            WHEN count(as_bigint) FILTER (value NOT LIKE '%.0') = count(*) THEN 'INT'
            WHEN count(as_double) = count(value) THEN 'FLOAT'
            WHEN count(*) FILTER (value IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false'))
                 = count(*) THEN 'BOOLEAN'
            ELSE 'VARCHAR(255)' END AS sql_type,
       count(record_id) - count(value) AS missing_fields
FROM headers
LEFT JOIN csv_fields USING (file_path, name, place)
WHERE name NOT IN ('', 'Unnamed: 0')
GROUP BY file_path, name, place
