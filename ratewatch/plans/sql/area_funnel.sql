-- uses: totals_by_month
WITH members AS (
  FROM totals_by_month JOIN practices USING (practice_code)
), areas AS (
  SELECT level, area_code, sum(total_items) AS total_items, sum(total_list_size) AS total_list_size
  FROM (SELECT 'pcn' AS level, pcn_code AS area_code, * FROM members
        UNION ALL
        SELECT 'icb', icb_code, * FROM members)
  WHERE area_code IS NOT NULL
  GROUP BY ALL
)
SELECT *, per_1000(total_items, total_list_size) AS rate_per_1000,
       avg(rate_per_1000) OVER (PARTITION BY level) AS mean_rate, funnel_verdict(total_list_size)
FROM areas
