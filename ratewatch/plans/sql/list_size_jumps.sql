-- uses: largest_list_sizes
SELECT later.practice_code, later.month, earlier.largest AS previous_size,
       later.largest AS list_size, list_size / previous_size AS ratio
FROM largest_list_sizes later
JOIN largest_list_sizes earlier
  ON earlier.practice_code = later.practice_code AND earlier.month + INTERVAL 1 MONTH = later.month
WHERE least(list_size, previous_size) > 0 AND list_size + previous_size IS NOT NULL
  AND greatest(list_size, previous_size) > 1.25 * least(list_size, previous_size)
