-- uses: practice_month_rates
SELECT m.practice_code, m.month, m.rate_per_1000, avg(w.rate_per_1000) AS rolling_rate,
       count(w.rate_per_1000)::INT AS n_months
FROM practice_month_rates m
JOIN practice_month_rates w
  ON w.practice_code = m.practice_code AND date_diff('month', w.month, m.month) BETWEEN 0 AND 2
GROUP BY ALL
