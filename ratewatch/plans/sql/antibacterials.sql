-- uses: parsed_prescribing
SELECT * FROM parsed_prescribing WHERE starts_with(bnf_code, '0501')
