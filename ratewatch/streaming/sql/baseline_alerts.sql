-- uses: rated_months
WITH baselines AS (
  SELECT practice_code, avg(rate_per_1000) AS centre,
         centre + 2.66 * avg(abs(step)) AS ucl, centre - 2.66 * avg(abs(step)) AS lcl
  FROM rated_months
  WHERE point_no <= 12
  GROUP BY practice_code
)
SELECT practice_code, month, rate_per_1000, centre, ucl, lcl, outside_chart(rate_per_1000) AS signal
FROM rated_months JOIN baselines USING (practice_code)
WHERE point_no > 12 AND signal <> ''
