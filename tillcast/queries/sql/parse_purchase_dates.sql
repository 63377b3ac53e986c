-- uses: readable_days
SELECT date, day AS purchase_day,
       CASE WHEN date IS NULL THEN 'missing'
            WHEN day IS NULL THEN 'unreadable'
            WHEN length(date) = 10 THEN 'dashed'
            ELSE 'compact' END AS status,
       count(*) AS line_count
FROM purchase_lines
LEFT JOIN readable_days USING (date)
GROUP BY date, day
