-- uses: practice_month_rates, loaded_rows
WITH dated AS (
  SELECT *, date_trunc('month', date_in(month))::DATE AS first_day
  FROM loaded_rows
  WHERE is_kept AND practice_code IS NOT NULL AND first_day IS NOT NULL
), incoming AS (
  SELECT practice_code, first_day AS month,
         sum(coalesce(number_in(d.items), 0))
           FILTER (type = 'prescribing' AND d.items IS NOT NULL) AS items,
         coalesce(max(number_in(d.list_size)) FILTER (type = 'list_size'), 0) AS list_size
  FROM dated d
  GROUP BY practice_code, first_day
  HAVING bool_or(type = 'prescribing' AND d.items IS NOT NULL)
)
SELECT i.*, per_1000(i.items, i.list_size) AS rate_per_1000,
       if(s.items IS NULL, 'inserted', 'updated') AS action
FROM incoming i LEFT JOIN practice_month_rates s USING (practice_code, month)
UNION ALL
SELECT *, 'kept' FROM practice_month_rates ANTI JOIN incoming USING (practice_code, month)
