-- uses: tidy_row_rates
SELECT day AS month, avg(rate_per_1000) AS rate_per_1000
FROM (SELECT date_in(month) AS day, rate_per_1000 FROM tidy_row_rates)
WHERE day IS NOT NULL
GROUP BY day
