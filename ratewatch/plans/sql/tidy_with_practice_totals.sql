-- uses: tidy, practice_totals
SELECT practice_code, month, bnf_code, items, total_list_size
FROM tidy LEFT JOIN practice_totals USING (practice_code)
