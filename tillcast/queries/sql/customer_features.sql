-- uses: features_at_cutoffs
SELECT customer_id, recency, frequency, price_sum, price_mean, spend AS spend_60_day,
       spend_flag AS spend_60_flag
FROM features_at_cutoffs
WHERE days_back = 60
