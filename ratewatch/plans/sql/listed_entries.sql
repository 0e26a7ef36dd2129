SELECT entry_no, without_markers(m.month) AS month, url, file_name, type
FROM manifest m
WHERE m.month IS NULL OR NOT starts_with(m.month, '#')
