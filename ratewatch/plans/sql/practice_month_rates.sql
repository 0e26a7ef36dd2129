-- uses: counted_antibacterials, largest_list_sizes
SELECT practice_code, month, items, coalesce(largest, 0) AS list_size,
       per_1000(items, list_size) AS rate_per_1000
FROM (SELECT practice_code, month, sum(items) AS items FROM counted_antibacterials GROUP BY ALL)
LEFT JOIN largest_list_sizes USING (practice_code, month)
