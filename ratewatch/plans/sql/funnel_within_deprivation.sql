-- uses: totals_by_month, practice_quintiles
SELECT practice_code, imd_quintile, total_items, total_list_size, rate_per_1000,
       avg(rate_per_1000) OVER (PARTITION BY imd_quintile) AS mean_rate,
       funnel_verdict(total_list_size)
FROM totals_by_month LEFT JOIN practice_quintiles USING (practice_code)
