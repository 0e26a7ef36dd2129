-- uses: rated_months, practice_quintiles
WITH fifths AS (
  SELECT year(month)::INT AS year, imd_quintile, sum(list_size) AS w, sum(items) / w * 1000 AS y
  FROM rated_months JOIN practice_quintiles USING (practice_code)
  WHERE imd_quintile BETWEEN 1 AND 5
  GROUP BY 1, 2
), ranked AS (
  SELECT *, (SELECT sum(o.w * (1 + sign(o.imd_quintile - f.imd_quintile)) / 2) / sum(o.w)
             FROM fifths o
             WHERE o.year = f.year) AS x
  FROM fifths f
), lines AS (
  SELECT year, count(*)::INT AS n_quintiles, sum(w * y) / sum(w) AS rate_per_1000,
         CASE WHEN n_quintiles > 1
              THEN (sum(w) * sum(w * x * y) - sum(w * x) * sum(w * y))
                   / (sum(w) * sum(w * x * x) - sum(w * x) * sum(w * x)) END AS slope_index,
         rate_per_1000 - slope_index * sum(w * x) / sum(w) AS intercept
  FROM ranked
  GROUP BY year
)
SELECT * EXCLUDE (intercept),
       CASE WHEN intercept > 0 THEN (intercept + slope_index) / intercept END AS relative_index
FROM lines
