-- uses: features_at_cutoffs
SELECT cutoff, customer_id, recency, frequency, price_sum, price_mean, spend AS spend_60_day,
       spend_flag AS spend_60_flag
FROM features_at_cutoffs
WHERE horizon_days = 60
