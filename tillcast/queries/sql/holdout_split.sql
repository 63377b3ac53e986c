-- uses: purchases
WITH sided AS (
    SELECT *, max(day) OVER () - 60 AS cutoff,
           CASE WHEN day <= cutoff THEN 'history'
                WHEN day > cutoff THEN 'holdout'
                ELSE 'undated' END AS side
    FROM purchases
),
one_sided AS (SELECT customer_id FROM sided GROUP BY customer_id HAVING count(DISTINCT side) = 1)
SELECT side, cutoff, count(*) AS line_count, coalesce(sum(price), 0)::DOUBLE AS price_total,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (customer_id IN (FROM one_sided)) AS customers_only_here,
       min(day) AS first_date, max(day) AS last_date
FROM sided
GROUP BY side, cutoff
