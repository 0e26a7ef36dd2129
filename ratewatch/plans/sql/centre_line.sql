-- uses: practice_metrics
SELECT DISTINCT mean_rate AS centre_line FROM practice_metrics
