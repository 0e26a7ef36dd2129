-- uses: totals_by_month
SELECT *, avg(rate_per_1000) OVER () AS mean_rate,
       funnel_limit(1.96, total_list_size) AS ucl95, funnel_limit(-1.96, total_list_size) AS lcl95,
       funnel_verdict(total_list_size)
FROM totals_by_month
