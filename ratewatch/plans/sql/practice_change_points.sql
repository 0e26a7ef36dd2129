-- uses: rated_months
WITH cuts AS (
  SELECT practice_code, c.month AS change_month,
         count(*) FILTER (p.month < c.month)::INT AS n_before,
         count(*) FILTER (p.month >= c.month)::INT AS n_after,
         avg(p.rate_per_1000) FILTER (p.month < c.month) AS mean_before,
         avg(p.rate_per_1000) FILTER (p.month >= c.month) AS mean_after,
         n_before * var_pop(p.rate_per_1000) FILTER (p.month < c.month)
           + n_after * var_pop(p.rate_per_1000) FILTER (p.month >= c.month) AS squares
  FROM rated_months c JOIN rated_months p USING (practice_code)
  GROUP BY practice_code, c.month
  HAVING n_before >= 6 AND n_after >= 6
), best AS (
  FROM cuts QUALIFY squares <= min(squares) OVER (PARTITION BY practice_code) + 1e-6
)
SELECT * EXCLUDE (squares)
FROM best
QUALIFY change_month = min(change_month) OVER (PARTITION BY practice_code)
