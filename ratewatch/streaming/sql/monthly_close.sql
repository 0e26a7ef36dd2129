-- uses: antibacterials
SELECT icb_code, first_day AS month,
       count(*) FILTER (is_on_time) AS on_time_rows,
       coalesce(sum(n_items) FILTER (is_on_time), 0) AS on_time_items,
       count(*) FILTER (NOT is_on_time) AS late_rows,
       coalesce(sum(n_items) FILTER (NOT is_on_time), 0) AS late_items
FROM (SELECT *, received_at < first_day + INTERVAL 3 MONTH AS is_on_time FROM antibacterials)
LEFT JOIN practices USING (practice_code)
WHERE items IS NOT NULL AND first_day IS NOT NULL
GROUP BY icb_code, first_day
