-- uses: tidy
SELECT practice_code, month, bnf_code, items, list_size FROM tidy WHERE items IS NOT NULL
