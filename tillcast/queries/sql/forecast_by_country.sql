-- All columns but the two expected figures.
-- uses: purchases
WITH lines AS (SELECT * EXCLUDE (country), day > max(day) OVER () - 60 AS is_recent FROM purchases)
SELECT country, count(DISTINCT customer_id) AS customers,
       coalesce(sum(price), 0)::DOUBLE AS lifetime_revenue,
       count(DISTINCT customer_id) FILTER (is_recent) AS recent_buyers,
       coalesce(sum(price) FILTER (is_recent), 0)::DOUBLE AS recent_revenue
FROM lines
LEFT JOIN customer_countries USING (customer_id)
WHERE customer_id IS NOT NULL AND day IS NOT NULL
GROUP BY country
