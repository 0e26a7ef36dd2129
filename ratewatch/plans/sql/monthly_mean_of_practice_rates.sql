-- uses: monthly_totals
SELECT month, mean_practice_rate AS rate_per_1000 FROM monthly_totals
