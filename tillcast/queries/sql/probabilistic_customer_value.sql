-- uses: purchases
SELECT customer_id, count(DISTINCT day) - 1 AS repeat_days, max(day) - min(day) AS last_age,
       (SELECT max(day) FROM purchases) - min(day) AS age,
       coalesce(sum(price), 0)::DOUBLE / count(DISTINCT day) AS day_spend
FROM purchases
WHERE customer_id IS NOT NULL AND day IS NOT NULL
GROUP BY customer_id
