-- uses: tidy_rows_as_summed
SELECT practice_code, sum(items) AS total_items, sum(list_size) AS total_list_size,
       CASE WHEN total_list_size > 0 THEN total_items / total_list_size * 1000 END AS rate_per_1000
FROM tidy_rows_as_summed
WHERE practice_code IS NOT NULL
GROUP BY practice_code
