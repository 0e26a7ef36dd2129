-- uses: loaded_rows, loaded_list_sizes, lookup_rows
SELECT file_name, r.practice_code, r.month, bnf_code, items, l.list_size, imd_quintile
FROM loaded_rows r
LEFT JOIN loaded_list_sizes l
  ON r.practice_code IS NOT DISTINCT FROM l.practice_code AND r.month IS NOT DISTINCT FROM l.month
LEFT JOIN lookup_rows i ON r.practice_code IS NOT DISTINCT FROM i.practice_code
WHERE type = 'prescribing' AND is_kept
