-- uses: counted_antibacterials, parsed_list_sizes
WITH loads AS (
  SELECT DISTINCT date_trunc('month', received_at)::DATE AS load_month FROM prescribing
), items_then AS (
  SELECT load_month, practice_code, month, sum(items) AS items
  FROM counted_antibacterials JOIN loads ON received_at < load_month + INTERVAL 1 MONTH
  GROUP BY ALL
), sizes_then AS (
  SELECT load_month, practice_code, first_day AS month, max(n_patients) AS largest
  FROM parsed_list_sizes JOIN loads ON received_at < load_month + INTERVAL 1 MONTH
  GROUP BY load_month, practice_code, first_day
), totals AS (
  SELECT load_month, practice_code, sum(items) AS total_items,
         coalesce(sum(largest), 0) AS total_list_size
  FROM items_then LEFT JOIN sizes_then USING (load_month, practice_code, month)
  GROUP BY ALL
)
SELECT * EXCLUDE (ucl998, lcl998)
FROM (SELECT *, per_1000(total_items, total_list_size) AS rate_per_1000,
             avg(rate_per_1000) OVER (PARTITION BY load_month) AS mean_rate,
             funnel_verdict(total_list_size)
      FROM totals)
