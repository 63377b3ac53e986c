-- uses: customer_features
WITH ranked AS (
    SELECT customer_id, name, value,
           rank() OVER (PARTITION BY name ORDER BY round(value::DECIMAL(24, 9), 6))
           + (count(*) OVER (PARTITION BY name, round(value::DECIMAL(24, 9), 6)) - 1) / 2 AS rank
    FROM (SELECT customer_id, COLUMNS(* EXCLUDE (customer_id))::DOUBLE FROM customer_features)
    UNPIVOT (value FOR name IN (
        recency, frequency, price_sum, price_mean, spend_60_day, spend_60_flag
    ))
),
pairs AS (
    SELECT feature, unnest(['spend_60_day', 'spend_60_flag']) AS target
    FROM unnest(['recency', 'frequency', 'price_sum', 'price_mean']) AS features(feature)
)
SELECT feature, target, count(x.value) AS customers,
       nullif(corr(x.value, y.value), 'NaN') AS pearson,
       nullif(corr(x.rank, y.rank), 'NaN') AS spearman
FROM pairs
LEFT JOIN ranked AS x ON x.name = feature
LEFT JOIN ranked AS y ON y.name = target AND y.customer_id = x.customer_id
GROUP BY feature, target
