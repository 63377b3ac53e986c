-- Every day of the tables' date texts, under both texts that name it.
WITH texts AS (
    SELECT date FROM purchase_lines
    UNION SELECT date FROM refined_sales
    UNION SELECT unnest(regexp_extract_all(record_text, '[0-9-]{8,10}')) FROM csv_records
),
days AS (
    SELECT DISTINCT try_strptime(replace(date, '-', ''), '%Y%m%d')::DATE AS day FROM texts
)
SELECT day, unnest([strftime(day, '%Y-%m-%d'), strftime(day, '%Y%m%d')]) AS date
FROM days
WHERE year(day) BETWEEN 1 AND 9999
