SELECT feed_id, arrived_at, coalesce(customer_id, 0) AS customer_id,
       coalesce(country, '0') AS country, purchased_at, coalesce(product_id, 0) AS product_id,
       coalesce(quantity, 0) AS quantity, coalesce(if(isnan(price), NULL, price), 0) AS price,
       coalesce(product_category, '0') AS product_category
FROM purchase_feed
WHERE purchased_at IS NOT NULL AND greatest(length(country), length(product_category), 0) <= 255
