SELECT practice_code, lsoa_code, imd_score, imd_quintile
FROM practices
LEFT JOIN (SELECT *, ntile(5) OVER (ORDER BY imd_score DESC, lsoa_code)::INT AS imd_quintile
           FROM lsoa_scores
           WHERE isfinite(imd_score)) USING (lsoa_code)
