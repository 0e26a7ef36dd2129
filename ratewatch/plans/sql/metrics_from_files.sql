-- uses: tidy_from_files
WITH totals AS (
  SELECT practice_code,
         sum(coalesce(number_in(items), 0)) AS total_items,
         sum(coalesce(number_in(list_size), 0)) AS total_list_size,
         per_1000(total_items, total_list_size) AS rate_per_1000,
         avg(rate_per_1000) OVER () AS mean_rate
  FROM tidy_from_files
  WHERE practice_code IS NOT NULL AND items IS NOT NULL
  GROUP BY practice_code
)
SELECT *,
       funnel_limit(1.96, total_list_size) AS ucl95, funnel_limit(-1.96, total_list_size) AS lcl95,
       funnel_verdict(total_list_size)
FROM totals
