-- uses: parsed_prescribing
SELECT missing_from, code, count(*) AS n_rows
FROM (
  SELECT 'list_sizes' AS missing_from, practice_code AS code
  FROM parsed_prescribing ANTI JOIN list_sizes USING (practice_code)
  UNION ALL
  SELECT 'imd_lookup', practice_code
  FROM parsed_prescribing ANTI JOIN imd_lookup USING (practice_code)
  UNION ALL
  SELECT 'practices', practice_code
  FROM parsed_prescribing ANTI JOIN practices USING (practice_code)
  UNION ALL
  SELECT 'drug_codes', bnf_code
  FROM parsed_prescribing ANTI JOIN drug_codes USING (bnf_code)
)
WHERE code IS NOT NULL
GROUP BY ALL
