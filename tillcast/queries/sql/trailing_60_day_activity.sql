-- uses: purchases
WITH lines AS (SELECT *, min(day) OVER (PARTITION BY customer_id) AS first_day FROM purchases)
SELECT end_date, count(*) AS line_count, coalesce(sum(price), 0)::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) FILTER (first_day >= end_date - 59) AS new_customers
FROM (SELECT DISTINCT day AS end_date FROM purchases)
JOIN lines ON day BETWEEN end_date - 59 AND end_date
GROUP BY end_date
