-- uses: parsed_prescribing
SELECT practice_code, month, bnf_code, items,
       CASE WHEN practice_code IS NULL THEN 'no_practice'
            WHEN first_day IS NULL THEN 'bad_month'
            WHEN NOT regexp_full_match(coalesce(bnf_code, ''), '[0-9A-Z]{15}') THEN 'bad_code'
            WHEN items IS NULL THEN 'no_items'
            WHEN n_items IS NULL THEN 'bad_items'
            WHEN n_items < 0 THEN 'negative_items' END AS reason
FROM parsed_prescribing
WHERE reason IS NOT NULL
