WITH judged AS (
    SELECT arrived_at::DATE AS arrival_day,
           CASE WHEN row_number() OVER same_line > 1 THEN 'redelivery'
                WHEN product_id IS NULL THEN 'keyless'
                WHEN row_number() OVER same_key > 1
                  OR product_id IN (SELECT product_id FROM purchase_lines) THEN 'correction'
                ELSE 'new' END AS kind
    FROM purchase_feed
    WINDOW same_key AS (PARTITION BY product_id ORDER BY arrived_at, feed_id),
           same_line AS (
               PARTITION BY customer_id, country, purchased_at, product_id, quantity,
                            if(isnan(price), NULL, price), product_category
               ORDER BY arrived_at, feed_id
           )
)
SELECT arrival_day, count(*) AS deliveries, count(*) FILTER (kind = 'new') AS new_lines,
       count(*) FILTER (kind = 'correction') AS corrections,
       count(*) FILTER (kind = 'keyless') AS keyless_lines,
       count(*) FILTER (kind = 'redelivery') AS redeliveries
FROM judged
GROUP BY arrival_day
