-- Lists every period of every customer, and finds the values by iterating their equation.
-- uses: purchases
WITH RECURSIVE bought AS (
    SELECT customer_id, -(((SELECT max(day) FROM purchases) - day) // 60) AS period,
           coalesce(sum(price), 0)::DOUBLE AS spend
    FROM purchases
    WHERE customer_id IS NOT NULL AND day IS NOT NULL
    GROUP BY 1, 2
),
periods AS (
    SELECT customer_id, unnest(range(min(period), 1)) AS period FROM bought GROUP BY customer_id
),
states AS (
    SELECT customer_id, period, coalesce(spend, 0) AS spend,
           least(period - max(period) FILTER (bought.spend IS NOT NULL) OVER so_far, 5) AS state
    FROM periods
    LEFT JOIN bought USING (customer_id, period)
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY period)
),
observed AS (
    SELECT state, lead(state) OVER in_order AS next_state, lead(spend) OVER in_order AS next_spend
    FROM states
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY period)
    QUALIFY next_state IS NOT NULL
),
moves AS MATERIALIZED (
    SELECT state, next_state, count(*) AS n, sum(next_spend) AS spend FROM observed GROUP BY ALL
),
estimates AS (
    SELECT 0 AS step, 0::BIGINT AS state, 0::DOUBLE AS value
    UNION ALL
    SELECT (SELECT max(step) FROM estimates) + 1, moves.state,
           sum(spend + 0.98 * n * coalesce(value, 0)) / sum(n)
    FROM moves
    LEFT JOIN estimates ON estimates.state = next_state
    WHERE (SELECT max(step) FROM estimates) < 1300
    GROUP BY moves.state
)
SELECT state::INT AS state, coalesce(sum(n), 0)::BIGINT AS observations,
       coalesce(sum(spend) / sum(n), 0) AS mean_spend, coalesce(max(value), 0) AS lifetime_value
FROM range(6) AS all_states(state)
LEFT JOIN moves USING (state)
LEFT JOIN (FROM estimates WHERE step = 1300) USING (state)
GROUP BY all_states.state
