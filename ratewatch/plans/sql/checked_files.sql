-- uses: split_lines
SELECT f.file_name, h.fields AS headers,
       list_transform(h.fields, lambda name: CASE name
         WHEN 'Practice' THEN 'practice_code' WHEN 'Month' THEN 'month'
         WHEN 'BNF_CODE' THEN 'bnf_code' WHEN 'Items' THEN 'items'
         WHEN 'ListSize' THEN 'list_size' ELSE name END) AS names,
       count(l.fields) AS n_rows,
       CASE WHEN h.fields IS NULL THEN 'zero_byte'
            WHEN max(len(l.fields)) > len(h.fields) THEN 'malformed' END AS fault
FROM raw_files f
LEFT JOIN split_lines h ON h.file_name = f.file_name AND h.is_header
LEFT JOIN split_lines l ON l.file_name = f.file_name AND NOT l.is_header
GROUP BY f.file_name, h.fields
