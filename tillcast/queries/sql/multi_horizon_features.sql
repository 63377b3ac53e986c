-- uses: features_at_cutoffs
SELECT horizon_days, customer_id, cutoff, recency, frequency, price_sum, price_mean, spend,
       spend_flag
FROM features_at_cutoffs
WHERE days_back = horizon_days
