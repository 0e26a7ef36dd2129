-- uses: practice_month_rates, practice_quintiles
SELECT imd_quintile, count(DISTINCT practice_code) AS n_practices, sum(items) AS total_items,
       sum(list_size) AS total_list_size, per_1000(total_items, total_list_size) AS rate_per_1000
FROM practice_month_rates LEFT JOIN practice_quintiles USING (practice_code)
GROUP BY imd_quintile
