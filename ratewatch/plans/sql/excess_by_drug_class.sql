-- uses: counted_antibacterials, practice_metrics_by_month
WITH rated AS (
  FROM practice_metrics_by_month WHERE rate_per_1000 IS NOT NULL
), classes AS (
  SELECT practice_code, left(bnf_code, 6) AS drug_class, sum(items) AS items
  FROM counted_antibacterials
  GROUP BY ALL
), excess AS (
  SELECT *, sum(items) OVER (PARTITION BY drug_class) * total_list_size
              / (SELECT sum(total_list_size) FROM rated) AS expected_items
  FROM classes JOIN rated USING (practice_code)
)
SELECT practice_code,
       row_number() OVER (PARTITION BY practice_code
                          ORDER BY items - expected_items DESC, drug_class)::INT AS driver_no,
       drug_class, items, expected_items, items - expected_items AS excess_items
FROM excess
WHERE outlier = 'high'
QUALIFY driver_no <= 3
