-- uses: purchases
WITH sided AS (SELECT *, day > max(day) OVER () - 60 AS in_holdout FROM purchases)
SELECT customer_id, coalesce(sum(price) FILTER (in_holdout), 0)::DOUBLE AS spend_60_day,
       1 AS spend_60_flag, bool_or(NOT in_holdout) AS has_history
FROM sided
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING bool_or(in_holdout)
