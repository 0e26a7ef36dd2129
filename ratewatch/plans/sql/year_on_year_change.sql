-- uses: rated_months
WITH pairs AS (
  SELECT practice_code, m.month, w.items, w.list_size, date_diff('month', w.month, m.month) AS age
  FROM rated_months m JOIN rated_months w USING (practice_code)
  WHERE age BETWEEN 0 AND 23
)
SELECT practice_code, month, count(*) FILTER (age < 12)::INT AS n_months,
       sum(items) FILTER (age < 12) / sum(list_size) FILTER (age < 12) * 1000 AS rate_12m,
       sum(items) FILTER (age >= 12) / sum(list_size) FILTER (age >= 12) * 1000
         AS previous_rate_12m,
       CASE WHEN previous_rate_12m > 0 THEN rate_12m / previous_rate_12m END AS ratio
FROM pairs
GROUP BY practice_code, month
