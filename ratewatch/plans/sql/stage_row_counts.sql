-- uses: tidy, practice_metrics, trend_series, funnel_series
SELECT 'tidy' AS stage, count(*) AS n_rows FROM tidy
UNION ALL SELECT 'metrics', count(*) FROM practice_metrics
UNION ALL SELECT 'trend', count(*) FROM trend_series
UNION ALL SELECT 'funnel', count(*) FROM funnel_series
