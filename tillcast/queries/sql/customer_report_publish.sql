-- uses: customer_features
SELECT customer_id::VARCHAR AS customer_id, recency::BIGINT::VARCHAR AS recency,
       frequency::VARCHAR AS frequency,
       round(price_sum::DECIMAL(24, 9), 2)::VARCHAR AS price_sum,
       round(price_mean::DECIMAL(24, 9), 2)::VARCHAR AS price_mean,
       round(spend_60_day::DECIMAL(24, 9), 2)::VARCHAR AS spend_60_day,
       spend_60_flag::VARCHAR AS spend_60_flag, coalesce(country, '') AS country
FROM customer_features
LEFT JOIN customer_countries USING (customer_id)
