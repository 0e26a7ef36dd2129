SELECT without_markers(i.practice_code) AS practice_code, imd_quintile
FROM imd_lookup i
