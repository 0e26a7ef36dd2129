-- uses: parsed_list_sizes
SELECT practice_code, first_day AS month, n_patients AS list_size, received_at
FROM parsed_list_sizes
WHERE practice_code IS NOT NULL AND first_day IS NOT NULL AND n_patients >= 0
QUALIFY row_number() OVER (PARTITION BY practice_code, first_day
                           ORDER BY received_at DESC, n_patients DESC) = 1
