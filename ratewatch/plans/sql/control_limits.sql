-- uses: standard_errors
SELECT * EXCLUDE (se),
       mean_rate + 1.96 * se AS ucl95, mean_rate - 1.96 * se AS lcl95,
       mean_rate + 3.09 * se AS ucl998, mean_rate - 3.09 * se AS lcl998
FROM standard_errors
