-- uses: rated_months
SELECT month, generate_subscripts(deciles, 1)::INT AS decile, n_practices,
       unnest(deciles) AS rate_per_1000
FROM (SELECT month, count(*) AS n_practices,
             quantile_cont(rate_per_1000, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS deciles
      FROM rated_months
      GROUP BY month)
