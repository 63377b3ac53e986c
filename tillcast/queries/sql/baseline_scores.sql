-- uses: customer_features
WITH recent AS (
    SELECT customer_id, sum(price)::DOUBLE AS spend, 1 AS flag
    FROM purchases
    WHERE (SELECT max(day) FROM purchases) - day BETWEEN 60 AND 119
    GROUP BY customer_id
),
errors AS (
    SELECT *, coalesce(spend, 0) - spend_60_day AS spend_error,
           coalesce(flag, 0) - spend_60_flag AS flag_error
    FROM customer_features
    LEFT JOIN recent USING (customer_id)
)
SELECT count(*) AS customers,
       1 - avg(spend_error ** 2) / nullif(var_pop(spend_60_day), 0) AS r2_spend,
       1 - avg(flag_error ** 2) / nullif(var_pop(spend_60_flag), 0) AS r2_flag,
       (r2_spend + r2_flag) / 2 AS r2_mean,
       avg(abs(spend_error)) AS spend_mae,
       avg((flag_error = 0)::INT) AS accuracy
FROM errors
