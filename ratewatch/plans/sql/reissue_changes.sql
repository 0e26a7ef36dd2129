-- uses: parsed_prescribing, loaded_prescribing
WITH sides AS (
  SELECT false AS is_new, practice_code, first_day, bnf_code, n_items FROM parsed_prescribing
  UNION ALL
  SELECT true, practice_code, CAST(date_trunc('month', date_in(month)) AS DATE), bnf_code,
         number_in(items)
  FROM loaded_prescribing
), sums AS (
  SELECT practice_code, first_day AS month, bnf_code,
         sum(coalesce(n_items, 0)) FILTER (NOT is_new) AS old_items,
         sum(coalesce(n_items, 0)) FILTER (is_new) AS new_items
  FROM sides
  WHERE practice_code IS NOT NULL AND first_day IS NOT NULL
  GROUP BY ALL
)
SELECT *, CASE WHEN old_items IS NULL THEN 'added'
               WHEN new_items IS NULL THEN 'removed'
               WHEN abs(new_items - old_items) > 1e-6 THEN 'revised' END AS change
FROM sums
WHERE change IS NOT NULL
  AND month IN (SELECT month FROM sums GROUP BY month
                HAVING count(old_items) > 0 AND count(new_items) > 0)
