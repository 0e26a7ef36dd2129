-- uses: totals_with_mean
SELECT *, CASE WHEN total_list_size > 0 AND mean_rate >= 0
               THEN sqrt(mean_rate / (total_list_size / 1000)) END AS se
FROM totals_with_mean
