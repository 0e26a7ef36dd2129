-- uses: antibacterials
SELECT DISTINCT practice_code, month, bnf_code, items, description, quantity, cost
FROM antibacterials
