WITH RECURSIVE walk AS (
  SELECT practice_code, [practice_code] AS trail, successor_code AS next_code, true AS is_registered
  FROM practices
  UNION ALL
  SELECT w.practice_code, list_append(trail, next_code), p.successor_code,
         p.practice_code IS NOT NULL
  FROM walk w LEFT JOIN practices p ON p.practice_code = w.next_code
  WHERE next_code IS NOT NULL AND NOT list_contains(trail, next_code)
)
SELECT practice_code, trail[-1] AS final_code, (len(trail) - 1)::INT AS n_links,
       CASE WHEN trail IS NULL THEN 'cycle'
            WHEN n_links = 0 THEN 'unmerged'
            WHEN is_registered THEN 'merged'
            ELSE 'unregistered' END AS status
FROM practices LEFT JOIN (FROM walk WHERE next_code IS NULL) USING (practice_code)
