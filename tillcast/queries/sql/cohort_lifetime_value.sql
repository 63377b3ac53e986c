-- uses: purchases
WITH lines AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM purchases
    WHERE customer_id IS NOT NULL AND day IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY cohort_month
),
months AS (
    SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS month_index,
           count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(price), 0)::DOUBLE AS revenue
    FROM lines
    GROUP BY ALL
)
SELECT cohort_month, month_index, cohort_size, active_customers,
       active_customers / cohort_size AS retention, revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_index) / cohort_size
           AS value_per_customer
FROM months
JOIN cohorts USING (cohort_month)
