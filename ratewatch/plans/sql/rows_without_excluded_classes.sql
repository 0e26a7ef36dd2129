-- uses: rows_with_code_prefix
SELECT * FROM rows_with_code_prefix WHERE left(bnf_code, 6) NOT IN ('050109', '050110')
