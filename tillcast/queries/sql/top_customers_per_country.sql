-- uses: lifetime_spend
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY rounded_spend DESC, customer_id))::INT
           AS position,
       customer_id, rounded_spend::DOUBLE AS total_spend, line_count
FROM lifetime_spend
LEFT JOIN customer_countries USING (customer_id)
QUALIFY position <= 10
