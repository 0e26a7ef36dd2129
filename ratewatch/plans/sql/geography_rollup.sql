-- uses: practice_month_rates
SELECT CASE grouping(icb_code, pcn_code, practice_code)
         WHEN 0 THEN 'practice' WHEN 1 THEN 'pcn' WHEN 3 THEN 'icb' ELSE 'national' END AS level,
       icb_code, pcn_code, practice_code, count(DISTINCT practice_code) AS n_practices,
       sum(items) AS total_items, sum(list_size) AS total_list_size,
       per_1000(total_items, total_list_size) AS rate_per_1000
FROM practice_month_rates LEFT JOIN practices USING (practice_code)
GROUP BY ROLLUP (icb_code, pcn_code, practice_code)
HAVING count(*) > 0
