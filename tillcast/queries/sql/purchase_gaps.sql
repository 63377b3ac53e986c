-- uses: purchases
WITH gaps AS (
    SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM purchases
    WHERE customer_id IS NOT NULL AND day IS NOT NULL
    GROUP BY customer_id, day
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap,
       median(gap::DOUBLE) AS median_gap, max(gap)::INT AS max_gap,
       ((SELECT max(day) FROM purchases) - max(day))::INT AS days_silent,
       (SELECT max(day) FROM purchases) - max(day) > max(gap) AS overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) > 1
