-- uses: parsed_prescribing
SELECT month, count(*) AS n_rows, date_in(month) AS parsed_month
FROM parsed_prescribing
GROUP BY month
