-- uses: practice_metrics, practice_metrics_by_month
SELECT practice_code, r.rate_per_1000 AS row_rate, m.rate_per_1000 AS month_rate,
       r.outlier AS row_outlier, m.outlier AS month_outlier,
       r.outlier <> coalesce(m.outlier, '') AS differs
FROM practice_metrics r LEFT JOIN practice_metrics_by_month m USING (practice_code)
