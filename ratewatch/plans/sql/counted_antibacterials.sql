-- uses: antibacterials
SELECT practice_code, first_day AS month, bnf_code, coalesce(n_items, 0) AS items, received_at
FROM antibacterials a
WHERE practice_code IS NOT NULL AND a.items IS NOT NULL AND first_day IS NOT NULL
