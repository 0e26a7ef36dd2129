-- uses: antibacterials
WITH years AS (
  SELECT practice_code, year(first_day)::INT AS year, sum(n_items) AS total_items,
         coalesce(sum(n_items) FILTER (broad_spectrum), 0) AS broad_items
  FROM antibacterials LEFT JOIN drug_codes USING (bnf_code)
  WHERE practice_code IS NOT NULL AND first_day IS NOT NULL AND n_items > 0
  GROUP BY ALL
)
SELECT *, broad_items / total_items AS share,
       sum(broad_items) OVER (PARTITION BY year) / sum(total_items) OVER (PARTITION BY year)
         AS national_share,
       rank() OVER (PARTITION BY year ORDER BY share) - 1 AS n_lower
FROM years
