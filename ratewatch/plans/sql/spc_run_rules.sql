-- uses: rated_months
WITH points AS (
  SELECT *, avg(rate_per_1000) OVER (PARTITION BY practice_code) AS centre,
         rate_per_1000 - centre AS deviation
  FROM rated_months
), stretches AS (
  SELECT practice_code, point_no AS first_no,
         CASE WHEN count(*) FILTER (deviation > 1e-9) OVER nine = 9 THEN 'up'
              WHEN count(*) FILTER (deviation < -1e-9) OVER nine = 9 THEN 'down' END AS side,
         CASE WHEN count(*) FILTER (step > 1e-9) OVER next_five = 5 THEN 'up'
              WHEN count(*) FILTER (step < -1e-9) OVER next_five = 5 THEN 'down' END AS slope
  FROM points
  WINDOW series AS (PARTITION BY practice_code ORDER BY month),
         nine AS (series ROWS BETWEEN CURRENT ROW AND 8 FOLLOWING),
         next_five AS (series ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
)
SELECT practice_code, month, rate_per_1000, centre,
       coalesce(max(side) FILTER (point_no - first_no BETWEEN 0 AND 8), '') AS shift,
       coalesce(max(slope) FILTER (point_no - first_no BETWEEN 0 AND 5), '') AS trend
FROM points JOIN stretches USING (practice_code)
GROUP BY ALL
