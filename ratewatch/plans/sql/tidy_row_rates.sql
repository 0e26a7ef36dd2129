-- uses: tidy
SELECT practice_code, month, bnf_code, items, list_size,
       number_in(items) / nullif(number_in(list_size), 0) * 1000 AS rate_per_1000
FROM tidy
