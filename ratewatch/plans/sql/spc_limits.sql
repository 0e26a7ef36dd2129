-- uses: rated_months
SELECT practice_code, month, rate_per_1000, avg(rate_per_1000) OVER series AS centre,
       centre + 2.66 * avg(abs(step)) OVER series AS ucl,
       centre - 2.66 * avg(abs(step)) OVER series AS lcl,
       outside_chart(rate_per_1000) AS signal
FROM rated_months
WINDOW series AS (PARTITION BY practice_code)
