-- uses: practice_month_rates
SELECT practice_code, sum(items) AS total_items, sum(list_size) AS total_list_size,
       per_1000(total_items, total_list_size) AS rate_per_1000
FROM practice_month_rates
GROUP BY practice_code
