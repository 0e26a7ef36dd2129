-- uses: practice_metrics_by_month, refreshed_practice_months
WITH refreshed AS (
  SELECT *, per_1000(total_items, total_list_size) AS rate_per_1000,
         avg(rate_per_1000) OVER () AS mean_rate, funnel_verdict(total_list_size)
  FROM (SELECT practice_code, sum(items) AS total_items, sum(list_size) AS total_list_size
        FROM refreshed_practice_months
        GROUP BY practice_code)
)
SELECT practice_code, o.rate_per_1000 AS old_rate, n.rate_per_1000 AS new_rate,
       o.outlier AS old_outlier, n.outlier AS new_outlier
FROM practice_metrics_by_month o FULL JOIN refreshed n USING (practice_code)
WHERE o.outlier IS DISTINCT FROM n.outlier
