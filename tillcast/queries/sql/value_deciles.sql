-- uses: lifetime_spend
WITH cut AS (
    SELECT rounded_spend AS spend,
           1 + 10 * (row_number() OVER (ORDER BY rounded_spend DESC, customer_id) - 1)
               // count(*) OVER () AS decile
    FROM lifetime_spend
)
SELECT decile::INT AS decile, count(*) AS customers, sum(spend)::DOUBLE AS revenue,
       min(spend)::DOUBLE AS min_spend, max(spend)::DOUBLE AS max_spend,
       (sum(sum(spend)) OVER (ORDER BY decile))::DOUBLE
           / nullif(sum(sum(spend)) OVER (), 0)::DOUBLE AS cumulative_share
FROM cut
GROUP BY cut.decile
