-- uses: current_rfm
WITH smaller AS (
    SELECT customer_id, count(*) OVER () AS n,
           rank() OVER (ORDER BY recency) - 1 AS r,
           rank() OVER (ORDER BY frequency) - 1 AS f,
           rank() OVER (ORDER BY round(price_sum::DECIMAL(18, 4), 2)) - 1 AS m
    FROM current_rfm
)
SELECT customer_id, (1 + 5 * r // n)::INT AS r_score, (1 + 5 * f // n)::INT AS f_score,
       (1 + 5 * m // n)::INT AS m_score, concat(r_score, f_score, m_score) AS segment
FROM smaller
