-- Each known customer's spend and lines, dated or not, and their distinct days.
-- uses: purchases
SELECT customer_id, coalesce(sum(price), 0) AS spend, round(spend, 2) AS rounded_spend,
       count(*) AS line_count, count(DISTINCT day) AS days
FROM purchases
WHERE customer_id IS NOT NULL
GROUP BY customer_id
