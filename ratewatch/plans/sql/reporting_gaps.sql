-- uses: parsed_prescribing, largest_list_sizes
WITH silent AS (
  SELECT practice_code, month,
         lag(month) OVER (PARTITION BY practice_code ORDER BY month)
           IS DISTINCT FROM month - INTERVAL 1 MONTH AS starts_run
  FROM largest_list_sizes l
  WHERE largest > 0 AND NOT EXISTS (
    FROM parsed_prescribing p WHERE p.practice_code = l.practice_code AND p.first_day = l.month)
)
SELECT practice_code, min(month) AS first_month, max(month) AS last_month,
       count(*)::INT AS n_months
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY practice_code ORDER BY month) AS run_no
      FROM silent)
GROUP BY practice_code, run_no
