-- uses: first_purchase, lifetime_spend
SELECT product_category, count(*) AS customers, count(*) FILTER (days > 1) AS repeat_customers,
       avg(spend) AS mean_spend, median(spend::DOUBLE) AS median_spend
FROM first_purchase
JOIN lifetime_spend USING (customer_id)
GROUP BY product_category
