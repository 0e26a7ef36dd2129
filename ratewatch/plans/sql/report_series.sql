-- uses: tidy_from_files
WITH practice_months AS (
  SELECT practice_code, first_day AS month, sum(coalesce(number_in(items), 0)) AS total_items,
         coalesce(max(number_in(list_size)), 0) AS total_list_size
  FROM (SELECT *, CAST(date_trunc('month', date_in(month)) AS DATE) AS first_day
        FROM tidy_from_files)
  WHERE practice_code IS NOT NULL AND items IS NOT NULL AND first_day IS NOT NULL
  GROUP BY practice_code, first_day
), rates AS (
  SELECT *, per_1000(total_items, total_list_size) AS rate_per_1000
  FROM (FROM practice_months
        UNION ALL
        SELECT NULL, month, sum(total_items), sum(total_list_size)
        FROM practice_months GROUP BY month)
), steps AS (
  SELECT *,
         avg(rate_per_1000) OVER (PARTITION BY practice_code ORDER BY month
                                  RANGE INTERVAL 2 MONTH PRECEDING) AS rolling_rate,
         rate_per_1000 - lag(rate_per_1000 IGNORE NULLS)
                         OVER (PARTITION BY practice_code ORDER BY month) AS step
  FROM rates
)
SELECT * EXCLUDE (step),
       CASE WHEN rate_per_1000 IS NOT NULL THEN avg(rate_per_1000) OVER series END AS centre,
       centre + 2.66 * avg(abs(step)) OVER series AS ucl,
       centre - 2.66 * avg(abs(step)) OVER series AS lcl,
       outside_chart(rate_per_1000) AS signal
FROM steps
WINDOW series AS (PARTITION BY practice_code)
