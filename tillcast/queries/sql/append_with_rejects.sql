WITH batches AS (
    SELECT 'purchase_lines' AS batch, * FROM purchase_lines
    UNION ALL BY NAME
    SELECT 'purchase_feed' AS batch, * FROM purchase_feed
)
SELECT batch,
       CASE WHEN quantity NOT BETWEEN -2147483648 AND 2147483647
              OR customer_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
            WHEN length(country) > 255 OR length(product_category) > 255 THEN 'too_long'
            ELSE 'stored' END AS outcome,
       count(*) AS row_count,
       coalesce(fsum(if(isnan(price), NULL, price)), 0) AS price_total
FROM batches
GROUP BY ALL
