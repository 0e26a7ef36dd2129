-- uses: antibacterials, parsed_list_sizes
WITH outcomes AS (
  SELECT first_day, CASE
    WHEN EXISTS (FROM parsed_list_sizes l WHERE l.practice_code = a.practice_code
                 AND l.month = a.month AND n_patients > 0) THEN 'matched'
    WHEN EXISTS (FROM parsed_list_sizes l WHERE l.practice_code = a.practice_code
                 AND l.month = a.month) THEN 'unusable'
    WHEN EXISTS (FROM parsed_list_sizes l WHERE l.practice_code = a.practice_code
                 AND l.first_day = a.first_day) THEN 'respelled'
    ELSE 'absent' END AS outcome
  FROM antibacterials a
  WHERE practice_code IS NOT NULL AND first_day IS NOT NULL
)
SELECT first_day AS month, count(*) AS n_rows,
       count(*) FILTER (outcome = 'matched') AS n_matched,
       count(*) FILTER (outcome = 'unusable') AS n_unusable,
       count(*) FILTER (outcome = 'respelled') AS n_respelled,
       count(*) FILTER (outcome = 'absent') AS n_absent
FROM outcomes
GROUP BY first_day
