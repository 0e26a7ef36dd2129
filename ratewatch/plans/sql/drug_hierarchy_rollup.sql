-- uses: parsed_prescribing
WITH levels (level, code_length, parent_length) AS (
  VALUES (NULL, 0, NULL), ('chapter', 2, 0), ('section', 4, 2), ('class', 6, 4), ('chemical', 9, 6)
), sums AS (
  SELECT first_day, level, left(bnf_code, code_length) AS code,
         left(bnf_code, parent_length) AS parent, sum(coalesce(n_items, 0)) AS total_items,
         coalesce(sum(cost) FILTER (isfinite(cost)), 0) AS total_cost
  FROM parsed_prescribing JOIN levels ON code_length <= length(bnf_code)
  WHERE first_day IS NOT NULL AND items IS NOT NULL AND regexp_full_match(bnf_code, '[0-9A-Z]{15}')
  GROUP BY ALL
)
SELECT s.first_day AS month, s.level, s.code, s.total_items, s.total_cost,
       CASE WHEN p.total_items > 0 THEN s.total_items / p.total_items END AS share_of_parent
FROM sums s JOIN sums p ON p.first_day = s.first_day AND p.code = s.parent
