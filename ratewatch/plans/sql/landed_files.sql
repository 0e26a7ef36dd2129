-- uses: listed_entries
WITH sizes AS (
  SELECT file_name,
         CASE WHEN header <> '' THEN 1 + count(line) ELSE 0 END AS lines,
         CASE WHEN header <> '' THEN strlen(header) + 1 + coalesce(sum(strlen(line) + 1), 0)
              ELSE 0 END AS bytes
  FROM raw_files LEFT JOIN raw_lines USING (file_name)
  GROUP BY file_name, header
)
SELECT entry_no, file_name,
       CASE WHEN coalesce(file_name, '') = '' THEN 'no_file_name'
            WHEN coalesce(url, '') = '' THEN 'no_url'
            WHEN lines IS NULL THEN 'failed'
            ELSE 'landed' END AS status,
       CASE WHEN status = 'landed' THEN lines END AS n_lines,
       CASE WHEN status = 'landed' THEN bytes::BIGINT END AS n_bytes
FROM listed_entries LEFT JOIN sizes USING (file_name)
