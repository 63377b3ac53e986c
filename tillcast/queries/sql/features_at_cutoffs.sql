-- Labelled features for every cutoff and horizon that one of the queries uses.
-- uses: purchases
WITH windows AS (
    SELECT days_back, horizon_days, (SELECT max(day) FROM purchases) - days_back AS cutoff
    FROM (VALUES (30, 30), (90, 90), (60, 60), (120, 60), (180, 60), (240, 60), (300, 60),
                 (360, 60)) AS wanted(days_back, horizon_days)
),
per_customer AS (
    SELECT days_back, horizon_days, cutoff, customer_id,
           max(day) FILTER (day <= cutoff) AS last_day,
           count(*) FILTER (day <= cutoff) AS frequency,
           coalesce(sum(price) FILTER (day <= cutoff), 0)::DOUBLE AS price_sum,
           coalesce(avg(price) FILTER (day <= cutoff), 0) AS price_mean,
           coalesce(sum(price) FILTER (day > cutoff), 0)::DOUBLE AS spend,
           (max(day) > cutoff)::INT AS spend_flag
    FROM windows
    JOIN purchases ON day <= cutoff + horizon_days
    GROUP BY days_back, horizon_days, cutoff, customer_id
)
SELECT *, (last_day - max(last_day) OVER (PARTITION BY days_back))::DOUBLE AS recency
FROM per_customer
QUALIFY customer_id IS NOT NULL AND recency IS NOT NULL
