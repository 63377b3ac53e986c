-- uses: customer_features, current_rfm
WITH both_sets AS (
    SELECT true AS is_train, recency, frequency::DOUBLE AS frequency, price_sum, price_mean
    FROM customer_features
    UNION ALL
    SELECT false, recency, frequency, price_sum, price_mean FROM current_rfm
),
gaps AS (
    SELECT *,
           count_if(is_train) OVER so_far / count_if(is_train) OVER overall
           - count_if(NOT is_train) OVER so_far / count_if(NOT is_train) OVER overall AS gap
    FROM both_sets
    UNPIVOT (value FOR feature IN (recency, frequency, price_sum, price_mean))
    WINDOW overall AS (PARTITION BY feature),
           so_far AS (PARTITION BY feature ORDER BY round(value::DECIMAL(24, 9), 6))
)
SELECT feature, count(*) FILTER (is_train) AS train_customers,
       count(*) FILTER (NOT is_train) AS current_customers,
       avg(value) FILTER (is_train) AS train_mean, avg(value) FILTER (NOT is_train) AS current_mean,
       nullif(max(abs(gap)), 'NaN') AS distance
FROM unnest(['recency', 'frequency', 'price_sum', 'price_mean']) AS features(feature)
LEFT JOIN gaps USING (feature)
GROUP BY feature
