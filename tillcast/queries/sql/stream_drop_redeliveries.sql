SELECT DISTINCT customer_id, country, purchased_at, product_id, quantity,
       if(isnan(price), NULL, price) AS price, product_category
FROM purchase_feed
