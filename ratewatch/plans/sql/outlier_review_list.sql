-- uses: practice_metrics
SELECT practice_code, outlier, total_items, total_list_size, rate_per_1000,
       mean_rate * total_list_size / 1000 AS expected_items,
       total_items - expected_items AS excess_items
FROM practice_metrics
WHERE outlier <> ''
