-- uses: totals_by_month, final_successors
SELECT *, per_1000(total_items, total_list_size) AS rate_per_1000,
       avg(rate_per_1000) OVER () AS mean_rate, funnel_verdict(total_list_size)
FROM (SELECT coalesce(s.final_code, practice_code) AS final_code, count(*) AS n_practices,
             sum(total_items) AS total_items, sum(total_list_size) AS total_list_size
      FROM totals_by_month LEFT JOIN final_successors s USING (practice_code)
      GROUP BY 1)
