SELECT without_markers(p.practice_code) AS practice_code,
       without_markers(p.month) AS month,
       without_markers(p.bnf_code) AS bnf_code,
       without_markers(p.items) AS items,
       without_markers(p.description) AS description,
       quantity, cost, received_at,
       number_in(p.items) AS n_items,
       CAST(date_trunc('month', date_in(p.month)) AS DATE) AS first_day
FROM prescribing p
