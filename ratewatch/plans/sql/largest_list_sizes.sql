-- uses: parsed_list_sizes
SELECT practice_code, first_day AS month, max(n_patients) AS largest
FROM parsed_list_sizes
WHERE practice_code IS NOT NULL AND first_day IS NOT NULL
GROUP BY practice_code, first_day
