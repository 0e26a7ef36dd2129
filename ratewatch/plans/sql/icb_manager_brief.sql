-- uses: practice_metrics
SELECT icb_code, count(*) AS n_practices,
       count(*) FILTER (rate_per_1000 IS NULL) AS n_unrated,
       count(*) FILTER (outlier = 'high') AS n_high,
       count(*) FILTER (outlier = 'low') AS n_low,
       coalesce(sum(excess) FILTER (outlier = 'high'), 0) AS excess_items,
       first(practice_code ORDER BY excess DESC, practice_code)
         FILTER (outlier = 'high') AS top_practice,
       first(practice_name ORDER BY excess DESC, practice_code)
         FILTER (outlier = 'high') AS top_practice_name
FROM (SELECT *, total_items - mean_rate * total_list_size / 1000 AS excess FROM practice_metrics)
LEFT JOIN practices USING (practice_code)
GROUP BY icb_code
