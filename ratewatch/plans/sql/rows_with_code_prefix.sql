-- uses: antibacterials
SELECT practice_code, month, bnf_code, items FROM antibacterials
