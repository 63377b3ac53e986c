-- uses: customer_features
WITH rounded AS (
    SELECT * REPLACE (round(price_sum::DECIMAL(18, 4), 2)::DOUBLE AS price_sum)
    FROM customer_features
),
valuable AS (
    SELECT * FROM rounded QUALIFY 5 * count(*) OVER (ORDER BY price_sum) >= 4 * count(*) OVER ()
)
SELECT customer_id, country, recency, frequency, price_sum
FROM valuable
LEFT JOIN customer_countries USING (customer_id)
WHERE spend_60_flag = 0
