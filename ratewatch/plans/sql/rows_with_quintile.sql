-- uses: rows_with_code_prefix, lookup_rows
SELECT a.*, imd_quintile
FROM rows_with_code_prefix a
LEFT JOIN lookup_rows i ON a.practice_code IS NOT DISTINCT FROM i.practice_code
