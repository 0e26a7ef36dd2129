-- uses: parsed_prescribing, parsed_list_sizes, loaded_rows
WITH incoming AS (
  SELECT *, CAST(date_trunc('month', date_in(month)) AS DATE) AS first_day FROM loaded_rows
), drugs AS (
  SELECT practice_code, month, items
  FROM parsed_prescribing
  ANTI JOIN (FROM incoming WHERE type = 'prescribing') USING (practice_code, first_day)
  WHERE starts_with(bnf_code, '0501')
  UNION ALL
  SELECT practice_code, month, items FROM incoming WHERE type = 'prescribing' AND is_kept
), sizes AS (
  SELECT practice_code, month, list_size
  FROM parsed_list_sizes
  ANTI JOIN (FROM incoming WHERE type = 'list_size') USING (practice_code, first_day)
  UNION ALL
  SELECT practice_code, month, list_size FROM incoming WHERE type = 'list_size'
), totals AS (
  SELECT d.practice_code,
         sum(coalesce(number_in(items), 0)) AS total_items,
         sum(coalesce(number_in(list_size), 0)) AS total_list_size,
         per_1000(total_items, total_list_size) AS rate_per_1000,
         avg(rate_per_1000) OVER () AS mean_rate
  FROM drugs d
  LEFT JOIN sizes s ON d.practice_code = s.practice_code AND d.month IS NOT DISTINCT FROM s.month
  WHERE d.practice_code IS NOT NULL AND items IS NOT NULL
  GROUP BY d.practice_code
)
SELECT * EXCLUDE (ucl998, lcl998) FROM (SELECT *, funnel_verdict(total_list_size) FROM totals)
