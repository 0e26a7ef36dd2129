-- uses: antibacterials
SELECT first_day AS month, lag_months, count(*) AS n_rows, sum(coalesce(n_items, 0)) AS items,
       max(share_so_far) AS completeness
FROM (SELECT *, date_diff('month', first_day, received_at::DATE)::INT AS lag_months,
             cume_dist() OVER (PARTITION BY first_day ORDER BY lag_months) AS share_so_far
      FROM antibacterials
      WHERE first_day IS NOT NULL)
GROUP BY first_day, lag_months
