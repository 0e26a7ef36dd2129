-- uses: practice_month_rates, age_sex_weighted_rates
WITH totals AS (
  SELECT practice_code, sum(m.items) AS total_items, sum(list_size) AS patients,
         sum(weighted_units) AS units
  FROM practice_month_rates m JOIN age_sex_weighted_rates USING (practice_code, month)
  WHERE list_size > 0 AND weighted_units > 0
  GROUP BY practice_code
), crude AS (
  SELECT practice_code, per_1000(total_items, patients) AS rate_per_1000,
         avg(rate_per_1000) OVER () AS mean_rate, funnel_verdict(patients)
  FROM totals
), adjusted AS (
  SELECT practice_code, per_1000(total_items, units) AS rate_per_1000,
         avg(rate_per_1000) OVER () AS mean_rate, funnel_verdict(units)
  FROM totals
)
SELECT practice_code, crude.rate_per_1000 AS crude_rate, adjusted.rate_per_1000 AS adjusted_rate,
       crude.outlier AS crude_outlier, adjusted.outlier AS adjusted_outlier
FROM crude JOIN adjusted USING (practice_code)
