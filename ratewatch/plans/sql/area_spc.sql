-- uses: months_by_area
WITH pooled AS (
  SELECT level, icb_code, month, sum(items) / sum(list_size) * 1000 AS rate_per_1000
  FROM months_by_area
  GROUP BY ALL
), smoothed AS (
  SELECT *, avg(rate_per_1000) OVER (ordered RANGE INTERVAL 2 MONTH PRECEDING) AS rolling_rate,
         rate_per_1000 - lag(rate_per_1000) OVER ordered AS step
  FROM pooled
  WINDOW ordered AS (PARTITION BY level, icb_code ORDER BY month)
)
SELECT * EXCLUDE (step), avg(rate_per_1000) OVER series AS centre,
       centre + 2.66 * avg(abs(step)) OVER series AS ucl,
       centre - 2.66 * avg(abs(step)) OVER series AS lcl,
       outside_chart(rate_per_1000) AS signal
FROM smoothed
WINDOW series AS (PARTITION BY level, icb_code)
