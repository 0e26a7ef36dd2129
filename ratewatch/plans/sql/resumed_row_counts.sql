-- uses: tidy_from_files, metrics_from_files
SELECT 'tidy' AS stage, count(*) AS n_rows, true AS reused FROM tidy_from_files
UNION ALL SELECT 'metrics', count(*), false FROM metrics_from_files
UNION ALL SELECT 'trend', count(DISTINCT date_in(month)), false FROM tidy_from_files
UNION ALL SELECT 'funnel', count(*), false FROM metrics_from_files
