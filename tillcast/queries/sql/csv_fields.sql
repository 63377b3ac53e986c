-- One row per column of each well-formed CSV record: its value, null if missing, and its fault.
-- uses: csv_parsed_records, missing_markers
WITH places AS (
    SELECT record_id, file_path, unnest(names) AS name, unnest(fields) AS field,
           generate_subscripts(names, 1) AS place
    FROM csv_parsed_records
    WHERE NOT malformed
),
unquoted AS (
    SELECT *, if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS text
    FROM places
    WHERE name NOT IN ('', 'Unnamed: 0')
),
present AS (
    SELECT record_id, file_path, name, place,
           if(text IN (FROM missing_markers), NULL, text) AS value
    FROM unquoted
),
typed AS (
    SELECT *,
           TRY_CAST(regexp_extract(value, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS as_bigint,
           CASE WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(value AS DOUBLE))
                THEN TRY_CAST(value AS DOUBLE) END AS as_double
    FROM present
)
SELECT *,
       CASE WHEN value IS NULL THEN NULL
            WHEN name IN ('customer_id', 'product_id', 'quantity')
                THEN if(as_bigint IS NULL, 'bad_number', NULL)
            WHEN name = 'price' THEN if(as_double IS NULL, 'bad_number', NULL)
            WHEN length(value) > 255 THEN 'too_long' END AS fault
FROM typed
