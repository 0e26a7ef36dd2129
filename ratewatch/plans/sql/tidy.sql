-- uses: antibacterials, parsed_list_sizes, lookup_rows
SELECT a.practice_code, a.month, bnf_code, items, description, quantity, cost,
       list_size, imd_quintile
FROM antibacterials a
LEFT JOIN parsed_list_sizes l
  ON a.practice_code IS NOT DISTINCT FROM l.practice_code AND a.month IS NOT DISTINCT FROM l.month
LEFT JOIN lookup_rows i ON a.practice_code IS NOT DISTINCT FROM i.practice_code
