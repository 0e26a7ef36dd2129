-- uses: loaded_rows, loaded_list_sizes, lookup_rows
WITH loaded AS (
  SELECT entry_no, practice_code, file_name, count(*) AS n_loaded,
         count(*) FILTER (is_kept IS NOT TRUE) AS n_filtered,
         count(*) FILTER (is_kept AND items IS NULL) AS n_no_items
  FROM loaded_rows
  WHERE type = 'prescribing'
  GROUP BY ALL
), counted AS (
  SELECT entry_no, r.practice_code, count(*) AS n_rows,
         sum(number_in(r.items)) AS items, sum(number_in(l.list_size)) AS sizes
  FROM loaded_rows r
  LEFT JOIN loaded_list_sizes l
    ON r.practice_code IS NOT DISTINCT FROM l.practice_code AND r.month IS NOT DISTINCT FROM l.month
  LEFT JOIN lookup_rows i ON r.practice_code IS NOT DISTINCT FROM i.practice_code
  WHERE type = 'prescribing' AND is_kept AND r.items IS NOT NULL
  GROUP BY ALL
)
SELECT l.*, coalesce(n_rows, 0) - (n_loaded - n_filtered - n_no_items) AS n_extra,
       coalesce(n_rows, 0) AS n_counted, coalesce(items, 0) AS total_items,
       coalesce(sizes, 0) AS total_list_size
FROM loaded l
LEFT JOIN counted c
  ON l.entry_no = c.entry_no AND l.practice_code IS NOT DISTINCT FROM c.practice_code
