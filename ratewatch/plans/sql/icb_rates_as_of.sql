-- uses: practice_month_rates
WITH placed AS (
  SELECT *, (SELECT first(icb_code ORDER BY effective_on DESC, recorded_at DESC, change_id DESC)
             FROM practice_moves c
             WHERE c.practice_code = m.practice_code AND effective_on <= m.month) AS icb_code
  FROM practice_month_rates m
)
SELECT icb_code, month, count(*) AS n_practices, sum(items) AS total_items,
       sum(list_size) AS total_list_size, per_1000(total_items, total_list_size) AS rate_per_1000
FROM placed
GROUP BY icb_code, month
