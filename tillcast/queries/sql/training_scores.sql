-- The columns that describe the labels rather than the models.
-- uses: customer_features
SELECT count(*) AS customers, sum(spend_60_flag)::BIGINT AS buyers,
       var_pop(spend_60_day) AS spend_variance, var_pop(spend_60_flag) AS flag_variance
FROM customer_features
