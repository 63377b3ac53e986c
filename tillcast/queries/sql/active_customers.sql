-- The exact figures that approx_active_customers estimates.
-- uses: purchases
WITH lines AS (SELECT * FROM purchases WHERE customer_id IS NOT NULL AND day IS NOT NULL)
SELECT grain, date_trunc(grain, day)::DATE AS period_start,
       count(DISTINCT customer_id) AS customers, count(*) AS line_count
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM lines)
GROUP BY ALL
UNION ALL
SELECT 'all', date_trunc('month', min(day))::DATE, count(DISTINCT customer_id), count(*)
FROM lines
HAVING count(*) > 0
