-- uses: rated_months
WITH nationwide AS (
  SELECT month, sum(items) / sum(list_size) AS rate FROM rated_months GROUP BY month
), smoothed AS (
  SELECT m.month, m.rate,
         sum(w.rate * if(abs(date_diff('month', w.month, m.month)) = 6, 0.5, 1)) / 12 AS mean
  FROM nationwide m JOIN nationwide w ON abs(date_diff('month', w.month, m.month)) <= 6
  GROUP BY m.month, m.rate
  HAVING count(*) = 13 AND mean > 0
)
SELECT practice_code, month, rate_per_1000, coalesce(quotient, 1) AS seasonal_index,
       CASE WHEN seasonal_index > 0 THEN rate_per_1000 / seasonal_index END AS adjusted_rate
FROM rated_months
LEFT JOIN (SELECT month(month) AS month_no, avg(rate / mean) AS quotient FROM smoothed GROUP BY ALL)
  ON month_no = month(month)
