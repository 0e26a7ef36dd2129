-- uses: control_limits
SELECT *, outside_funnel(rate_per_1000) AS outlier FROM control_limits
