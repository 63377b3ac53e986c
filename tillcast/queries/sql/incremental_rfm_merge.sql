-- uses: purchases
WITH lines AS (
    SELECT customer_id, day, price FROM purchases
    UNION ALL
    SELECT customer_id, purchased_at::DATE, TRY_CAST(price AS DECIMAL(18, 4)) FROM purchase_feed
)
SELECT customer_id, max(day) AS last_date,
       (max(day) - (SELECT max(day) FROM lines))::DOUBLE AS recency, count(*) AS frequency,
       coalesce(sum(price), 0)::DOUBLE AS price_sum, coalesce(avg(price), 0) AS price_mean
FROM lines
WHERE customer_id IS NOT NULL AND day IS NOT NULL
GROUP BY customer_id
