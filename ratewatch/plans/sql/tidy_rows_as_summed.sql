-- uses: tidy_rows_with_items
SELECT practice_code, month, bnf_code,
       coalesce(number_in(t.items), 0) AS items,
       coalesce(number_in(t.list_size), 0) AS list_size
FROM tidy_rows_with_items t
