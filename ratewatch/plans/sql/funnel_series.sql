-- uses: practice_metrics
SELECT row_number() OVER (ORDER BY total_list_size, practice_code) AS point_no,
       practice_code, total_list_size, rate_per_1000, ucl95, lcl95, ucl998, lcl998,
       mean_rate AS centre_line
FROM practice_metrics
