-- uses: practice_month_rates
SELECT month, count(*) AS n_practices, sum(items) AS total_items, sum(list_size) AS total_list_size,
       per_1000(total_items, total_list_size) AS rate_per_1000,
       avg(m.rate_per_1000) AS mean_practice_rate
FROM practice_month_rates m
GROUP BY month
