-- uses: checked_files, split_lines
WITH header_columns AS (
  SELECT file_name, n_rows, generate_subscripts(headers, 1)::INT AS column_no,
         unnest(headers) AS source_name, unnest(names) AS name
  FROM checked_files
  WHERE fault IS NULL
), cells AS (
  SELECT c.*, fields[column_no] AS field, without_markers(field) AS value
  FROM header_columns c LEFT JOIN split_lines l ON l.file_name = c.file_name AND NOT is_header
)
SELECT file_name, column_no, source_name,
       CASE WHEN name IN ('practice_code', 'month', 'bnf_code', 'items', 'list_size')
            THEN name END AS standard_name,
       n_rows, n_rows - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
       max(length(value))::INT AS max_length
FROM cells
GROUP BY file_name, column_no, source_name, name, n_rows
