-- All columns but the two predictions.
-- uses: features_of_other_lines
WITH countries AS (
    SELECT customer_id, first(country ORDER BY day DESC, country) AS country
    FROM refreshed_sales
    JOIN readable_days USING (date)
    GROUP BY customer_id
)
SELECT * EXCLUDE (source)
FROM features_of_other_lines
JOIN countries USING (customer_id)
WHERE source = 'purchase_file'
