-- uses: rated_months
SELECT practice_code, month, list_size, rate_per_1000,
       avg(rate_per_1000) OVER (PARTITION BY month) AS mean_rate, funnel_verdict(list_size)
FROM rated_months
