SELECT customer_id, min(purchased_at) AS first_at, max(purchased_at) AS last_at,
       (epoch_us(max(purchased_at)) - (SELECT epoch_us(max(purchased_at)) FROM purchase_feed))
           / 86400e6 AS recency,
       count(*) AS frequency,
       coalesce(sum(TRY_CAST(price AS DECIMAL(18, 4))), 0)::DOUBLE AS price_sum,
       coalesce(avg(TRY_CAST(price AS DECIMAL(18, 4))), 0) AS price_mean
FROM purchase_feed
WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL
GROUP BY customer_id
