-- uses: counted_antibacterials, largest_list_sizes
WITH oral_months AS (
  SELECT practice_code, month, sum(items) AS items
  FROM counted_antibacterials JOIN drug_codes USING (bnf_code)
  WHERE route = 'oral' AND left(bnf_code, 6) NOT IN ('050109', '050110')
  GROUP BY ALL
), years AS (
  SELECT practice_code, year(month)::INT AS year, sum(items) AS total_items,
         coalesce(sum(largest), 0) AS total_list_size
  FROM oral_months LEFT JOIN largest_list_sizes USING (practice_code, month)
  GROUP BY ALL
)
SELECT *, per_1000(total_items, total_list_size) AS rate_per_1000,
       avg(rate_per_1000) OVER (PARTITION BY year) AS mean_rate, funnel_verdict(total_list_size)
FROM years
