-- uses: purchases
WITH customers AS (
    SELECT list(DISTINCT day ORDER BY day) AS own_days
    FROM purchases
    WHERE customer_id IS NOT NULL AND day IS NOT NULL
    GROUP BY customer_id
),
waits AS (
    SELECT coalesce(own_days[2], (SELECT max(day) FROM purchases)) - own_days[1] AS wait,
           len(own_days) > 1 AS has_ended
    FROM customers
),
steps AS (
    SELECT days, count(*) AS waiting, count(*) FILTER (has_ended AND wait = days) AS returned
    FROM (SELECT DISTINCT wait::INT AS days FROM waits WHERE has_ended)
    JOIN waits ON wait >= days
    GROUP BY days
)
SELECT *, 1 - product(1 - returned / waiting) OVER (ORDER BY days) AS share_returned FROM steps
