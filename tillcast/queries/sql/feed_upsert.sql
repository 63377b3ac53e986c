SELECT customer_id, country, strftime(purchased_at, '%Y-%m-%d') AS date, product_id, quantity,
       if(isnan(price), NULL, price) AS price, product_category, feed_id
FROM purchase_feed
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY arrived_at DESC, feed_id DESC) = 1
UNION ALL
SELECT customer_id, country, date, product_id, quantity, if(isnan(price), NULL, price),
       product_category, NULL
FROM purchase_lines
ANTI JOIN purchase_feed USING (product_id)
