-- uses: rows_with_code_prefix, parsed_list_sizes
SELECT a.*, list_size
FROM rows_with_code_prefix a
LEFT JOIN parsed_list_sizes l
  ON a.practice_code IS NOT DISTINCT FROM l.practice_code AND a.month IS NOT DISTINCT FROM l.month
