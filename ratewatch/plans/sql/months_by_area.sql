-- uses: rated_months
SELECT 'national' AS level, NULL::VARCHAR AS icb_code, month, items, list_size, rate_per_1000
FROM rated_months
UNION ALL
SELECT 'icb', icb_code, month, items, list_size, rate_per_1000
FROM rated_months JOIN practices USING (practice_code)
WHERE icb_code IS NOT NULL
