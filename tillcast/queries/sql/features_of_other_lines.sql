-- Labelled features over each set of lines other than the purchase lines, named by source.
-- uses: readable_days, csv_lines, refreshed_sales, refreshed_products
WITH lines AS (
    SELECT 'orders' AS source, o_custkey AS customer_id, o_orderdate::DATE::TIMESTAMP AS moment,
           l_extendedprice AS price
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    UNION ALL
    SELECT 'feed', customer_id, purchased_at, price
    FROM purchase_feed
    QUALIFY product_id IS NULL
         OR row_number() OVER (PARTITION BY product_id ORDER BY arrived_at DESC, feed_id DESC) = 1
    UNION ALL
    SELECT 'extract_file', customer_id, day, price
    FROM csv_lines
    JOIN readable_days USING (date)
    WHERE file_path = 'lake/clv_data.csv'
    UNION ALL
    SELECT 'purchase_file', customer_id, day, price
    FROM refreshed_sales
    JOIN refreshed_products USING (product_id)
    JOIN readable_days USING (date)
),
sided AS (
    SELECT source, customer_id, moment, TRY_CAST(price AS DECIMAL(38, 4)) AS price,
           moment <= max(moment) OVER (PARTITION BY source) - INTERVAL 60 DAYS AS in_history
    FROM lines
    WHERE moment IS NOT NULL
),
per_customer AS (
    SELECT source, customer_id,
           epoch_us(max(moment) FILTER (in_history)) AS last_micros,
           count(*) FILTER (in_history) AS frequency,
           coalesce(sum(price) FILTER (in_history), 0)::DOUBLE AS price_sum,
           coalesce(avg(price) FILTER (in_history), 0) AS price_mean,
           coalesce(sum(price) FILTER (NOT in_history), 0)::DOUBLE AS spend_60_day,
           bool_or(NOT in_history)::INT AS spend_60_flag
    FROM sided
    GROUP BY source, customer_id
)
SELECT source, customer_id,
       (last_micros - max(last_micros) OVER (PARTITION BY source)) / 86400e6 AS recency,
       frequency, price_sum, price_mean, spend_60_day, spend_60_flag
FROM per_customer
QUALIFY customer_id IS NOT NULL AND recency IS NOT NULL
