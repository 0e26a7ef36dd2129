SELECT practice_code, min(imd_quintile) AS imd_quintile FROM imd_lookup GROUP BY practice_code
