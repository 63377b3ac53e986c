-- Each CSV record with the names of its header and its fields, still quoted.
WITH split AS (
    SELECT record_id, file_path, record_text,
           string_split(header_text, ',') AS names,
           regexp_extract_all(
               record_text || ',', '("(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|),', 1
           ) AS fields
    FROM csv_records
    JOIN csv_files USING (file_path)
    WHERE record_text <> ''
)
SELECT *, len(fields) > len(names) OR array_to_string(fields, ',') <> record_text AS malformed
FROM split
