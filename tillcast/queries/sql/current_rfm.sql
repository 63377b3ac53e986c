-- uses: purchases
SELECT customer_id, (max(day) - (SELECT max(day) FROM purchases))::DOUBLE AS recency,
       count(*) AS frequency, coalesce(sum(price), 0)::DOUBLE AS price_sum,
       coalesce(avg(price), 0) AS price_mean
FROM purchases
WHERE customer_id IS NOT NULL AND day IS NOT NULL
GROUP BY customer_id
