-- uses: practice_month_rates
WITH units AS (
  SELECT practice_code, date_trunc('month', date_in(p.month))::DATE AS month,
         sum(patients * weight) AS weighted_units
  FROM population p JOIN age_sex_weights USING (age_band, sex)
  GROUP BY 1, 2
)
SELECT practice_code, month, items, rate_per_1000, weighted_units,
       per_1000(items, weighted_units) AS adjusted_rate
FROM practice_month_rates LEFT JOIN units USING (practice_code, month)
