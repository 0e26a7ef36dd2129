-- uses: loaded_rows
SELECT entry_no, practice_code, month, bnf_code, items, description, quantity, cost
FROM loaded_rows
WHERE type = 'prescribing'
