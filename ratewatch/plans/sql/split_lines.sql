SELECT file_name, is_header,
       list_transform(
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
         lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
FROM (SELECT file_name, true AS is_header, header AS line FROM raw_files
      UNION ALL
      SELECT file_name, false, line FROM raw_lines)
WHERE line <> ''
