-- uses: practice_totals
SELECT avg(rate_per_1000) AS mean_rate FROM practice_totals
