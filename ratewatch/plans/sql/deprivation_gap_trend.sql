-- uses: practice_month_rates, age_sex_weighted_rates, practice_quintiles
WITH fifths AS (
  SELECT month, imd_quintile, sum(m.items) / sum(list_size) * 1000 AS crude,
         sum(m.items) / sum(weighted_units) * 1000 AS adjusted
  FROM practice_month_rates m
  JOIN age_sex_weighted_rates USING (practice_code, month)
  JOIN practice_quintiles USING (practice_code)
  WHERE list_size > 0 AND weighted_units > 0
  GROUP BY ALL
)
SELECT month, poor.crude AS most_deprived_rate, rich.crude AS least_deprived_rate,
       CASE WHEN rich.crude > 0 THEN poor.crude / rich.crude END AS crude_ratio,
       CASE WHEN rich.adjusted > 0 THEN poor.adjusted / rich.adjusted END AS adjusted_ratio
FROM (FROM fifths WHERE imd_quintile = 1) poor
FULL JOIN (FROM fifths WHERE imd_quintile = 5) rich USING (month)
