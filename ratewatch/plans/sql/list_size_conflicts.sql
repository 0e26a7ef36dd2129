-- uses: antibacterials, parsed_list_sizes
SELECT practice_code, month, count(*) AS n_rows, count(DISTINCT n_patients) AS n_sizes,
       min(n_patients) AS min_size, max(n_patients) AS max_size,
       (count(*) - 1) * (SELECT count(*) FROM antibacterials a
                         WHERE a.practice_code IS NOT DISTINCT FROM l.practice_code
                           AND a.month IS NOT DISTINCT FROM l.month) AS extra_rows
FROM parsed_list_sizes l
GROUP BY practice_code, month
HAVING count(*) > 1
