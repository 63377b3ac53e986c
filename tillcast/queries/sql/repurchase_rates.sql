-- uses: customer_features
SELECT floor(-recency / 30)::INT AS recency_band,
       pow(2, floor(log2(frequency + 0.5)))::BIGINT AS frequency_band,
       count(*) AS customers, sum(spend_60_flag)::BIGINT AS buyers,
       avg(spend_60_flag) AS repurchase_rate, avg(spend_60_day) AS mean_spend
FROM customer_features
GROUP BY ALL
