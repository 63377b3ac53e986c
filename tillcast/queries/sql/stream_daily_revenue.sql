WITH lines AS (
    SELECT purchased_at::DATE AS purchase_day, country, TRY_CAST(price AS DECIMAL(18, 4)) AS price,
           arrived_at > purchased_at + INTERVAL 168 HOURS AS is_late
    FROM purchase_feed
    WHERE purchased_at IS NOT NULL
)
SELECT purchase_day, country, count(*) FILTER (NOT is_late) AS line_count,
       coalesce(sum(price) FILTER (NOT is_late), 0)::DOUBLE AS revenue,
       count(*) FILTER (is_late) AS late_lines,
       coalesce(sum(price) FILTER (is_late), 0)::DOUBLE AS late_revenue
FROM lines
GROUP BY purchase_day, country
