-- uses: listed_entries, checked_files, split_lines
SELECT entry_no, file_name, type,
       cells[list_position(names, 'practice_code')] AS practice_code,
       CASE WHEN list_contains(names, 'month') THEN cells[list_position(names, 'month')]
            ELSE e.month END AS month,
       cells[list_position(names, 'bnf_code')] AS bnf_code,
       cells[list_position(names, 'items')] AS items,
       cells[list_position(names, 'list_size')] AS list_size,
       cells[list_position(names, 'Description')] AS description,
       cells[list_position(names, 'Quantity')] AS quantity,
       cells[list_position(names, 'Cost')] AS cost,
       type = 'list_size' OR NOT list_contains(names, 'bnf_code')
         OR starts_with(bnf_code, '0501') AS is_kept
FROM listed_entries e
JOIN checked_files USING (file_name)
JOIN (SELECT file_name, list_transform(fields, lambda f: without_markers(f)) AS cells
      FROM split_lines WHERE NOT is_header) USING (file_name)
WHERE fault IS NULL AND type IN ('prescribing', 'list_size')
