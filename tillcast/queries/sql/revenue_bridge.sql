-- Lists every period of every customer beside the one before it.
-- uses: purchases
WITH bought AS (
    SELECT customer_id, ((SELECT max(day) FROM purchases) - day) // 60 AS periods_ago,
           coalesce(sum(price), 0) AS spend
    FROM purchases
    WHERE customer_id IS NOT NULL AND day IS NOT NULL
    GROUP BY 1, 2
),
periods AS (
    SELECT customer_id, max(periods_ago) AS first_period,
           unnest(range(max(periods_ago) + 1)) AS periods_ago
    FROM bought
    GROUP BY customer_id
),
compared AS (
    SELECT *, lag(spend) OVER (PARTITION BY customer_id ORDER BY periods_ago DESC) AS previous
    FROM periods
    LEFT JOIN bought USING (customer_id, periods_ago)
)
SELECT (SELECT max(day) FROM purchases) - (periods_ago * 60)::INT AS period_end,
       CASE WHEN periods_ago = first_period THEN 'new'
            WHEN spend IS NULL THEN 'lapsed'
            WHEN previous IS NULL THEN 'returned'
            WHEN spend > previous THEN 'grown'
            WHEN spend < previous THEN 'shrunk'
            ELSE 'steady' END AS movement,
       count(*) AS customers, coalesce(sum(previous), 0)::DOUBLE AS previous_revenue,
       coalesce(sum(spend), 0)::DOUBLE AS revenue
FROM compared
WHERE spend IS NOT NULL OR previous IS NOT NULL
GROUP BY 1, 2
