-- uses: seasonally_adjusted_rates
WITH RECURSIVE points AS (
  SELECT *, row_number() OVER series AS point_no,
         abs(adjusted_rate - lag(adjusted_rate) OVER series) AS moving_range
  FROM seasonally_adjusted_rates
  WHERE adjusted_rate IS NOT NULL
  WINDOW series AS (PARTITION BY practice_code ORDER BY month)
), spreads AS (
  SELECT practice_code, median(moving_range) / 0.954 AS sigma,
         median(adjusted_rate) FILTER (point_no <= 12) AS middle
  FROM points
  GROUP BY practice_code
), sums AS (
  SELECT practice_code,
         avg(greatest(middle - 2 * sigma, least(middle + 2 * sigma, adjusted_rate))) AS centre,
         sigma, 12::BIGINT AS point_no, 0::DOUBLE AS upward, 0::DOUBLE AS downward
  FROM points p JOIN spreads USING (practice_code)
  WHERE p.point_no <= 12 AND sigma > 1e-9
  GROUP BY practice_code, sigma
  UNION ALL
  SELECT practice_code, centre, sigma, point_no,
         greatest(0, upward * carried + z - 0.5), greatest(0, downward * carried - z - 0.5)
  FROM (SELECT s.* REPLACE (p.point_no AS point_no),
               greatest(-2, least(2, (adjusted_rate - centre) / sigma)) AS z,
               (greatest(upward, downward) <= 8.5)::INT AS carried
        FROM sums s
        JOIN points p ON p.practice_code = s.practice_code AND p.point_no = s.point_no + 1)
)
SELECT practice_code, month, adjusted_rate, centre, upward, downward,
       CASE WHEN upward > 8.5 THEN 'up' WHEN downward > 8.5 THEN 'down' ELSE '' END AS signal
FROM sums JOIN points USING (practice_code, point_no)
WHERE point_no > 12
