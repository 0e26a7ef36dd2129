-- uses: practice_metrics_by_month
WITH scored AS (
  SELECT practice_code, rate_per_1000, mean_rate, sqrt(mean_rate / (total_list_size / 1000)) AS se,
         (rate_per_1000 - mean_rate) / se AS z
  FROM practice_metrics_by_month
  WHERE rate_per_1000 IS NOT NULL AND mean_rate > 0
), clamped AS (
  SELECT *,
         least(greatest(z, quantile_cont(z, 0.1) OVER ()), quantile_cont(z, 0.9) OVER ()) AS tamed
  FROM scored
)
SELECT practice_code, rate_per_1000, z, avg(tamed * tamed) OVER () AS phi,
       mean_rate + 3.09 * se * sqrt(greatest(phi, 1)) AS ucl998,
       mean_rate - 3.09 * se * sqrt(greatest(phi, 1)) AS lcl998,
       outside_funnel(rate_per_1000) AS outlier
FROM clamped
