-- uses: practice_month_rates
SELECT *, row_number() OVER series AS point_no,
       rate_per_1000 - lag(rate_per_1000) OVER series AS step
FROM practice_month_rates
WHERE rate_per_1000 IS NOT NULL
WINDOW series AS (PARTITION BY practice_code ORDER BY month)
