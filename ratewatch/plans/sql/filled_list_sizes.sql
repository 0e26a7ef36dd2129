-- uses: practice_month_rates, largest_list_sizes
WITH known AS (
  FROM largest_list_sizes WHERE largest > 0
), filled AS (
  SELECT m.practice_code, m.month, items,
         CASE WHEN b.month < a.month
              THEN b.largest + (a.largest - b.largest) * datediff('month', b.month, m.month)
                                                       / datediff('month', b.month, a.month)
              ELSE coalesce(b.largest, a.largest) END AS list_size,
         CASE WHEN b.month = m.month THEN 'reported'
              WHEN b.month < a.month THEN 'interpolated'
              WHEN coalesce(b.month, a.month) IS NOT NULL THEN 'carried'
              ELSE 'none' END AS source
  FROM practice_month_rates m
  ASOF LEFT JOIN known b ON b.practice_code = m.practice_code AND m.month >= b.month
  ASOF LEFT JOIN known a ON a.practice_code = m.practice_code AND m.month <= a.month
)
SELECT *, per_1000(items, list_size) AS rate_per_1000 FROM filled
