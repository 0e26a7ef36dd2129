-- uses: rows_without_excluded_classes
SELECT r.*, chemical
FROM rows_without_excluded_classes r JOIN drug_codes USING (bnf_code)
WHERE route = 'oral'
