-- uses: purchases
WITH lines AS (
    SELECT *, date_trunc('month', day)::DATE AS month_start FROM purchases WHERE day IS NOT NULL
)
SELECT grouping(month_start, country, product_category)::INT AS rolled_up, month_start, country,
       product_category, count(*) AS line_count, count(DISTINCT customer_id) AS customers,
       coalesce(sum(price), 0)::DOUBLE AS revenue
FROM lines
GROUP BY CUBE (month_start, country, product_category)
HAVING count(*) > 0
