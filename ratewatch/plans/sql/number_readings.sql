-- uses: tidy
SELECT column_name, text, count(*) AS n_rows, number_in(text) AS number
FROM (SELECT 'items' AS column_name, items AS text FROM tidy
      UNION ALL
      SELECT 'list_size', list_size FROM tidy)
GROUP BY column_name, text
