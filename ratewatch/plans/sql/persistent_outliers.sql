-- uses: monthly_funnel
WITH marked AS (
  SELECT *,
         lag((month + INTERVAL 1 MONTH, outlier)) OVER (PARTITION BY practice_code ORDER BY month)
           IS DISTINCT FROM (month::TIMESTAMP, outlier) AS starts_run
  FROM monthly_funnel
)
SELECT practice_code, min(month) AS first_month, max(month) AS last_month,
       count(*)::INT AS n_months, outlier
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY practice_code ORDER BY month) AS run_no
      FROM marked)
GROUP BY practice_code, outlier, run_no
HAVING outlier <> '' AND count(*) >= 6
