-- uses: antibacterials
SELECT practice_code, sum(coalesce(n_items, 0)) AS total_items, 0::DOUBLE AS total_list_size,
       NULL::DOUBLE AS rate_per_1000, NULL::DOUBLE AS mean_rate,
       NULL::DOUBLE AS ucl95, NULL::DOUBLE AS lcl95, NULL::DOUBLE AS ucl998, NULL::DOUBLE AS lcl998,
       '' AS outlier
FROM antibacterials
WHERE practice_code IS NOT NULL AND items IS NOT NULL
GROUP BY practice_code
