SELECT without_markers(l.practice_code) AS practice_code,
       without_markers(l.month) AS month,
       without_markers(l.list_size) AS list_size,
       received_at,
       number_in(l.list_size) AS n_patients,
       CAST(date_trunc('month', date_in(l.month)) AS DATE) AS first_day
FROM list_sizes l
