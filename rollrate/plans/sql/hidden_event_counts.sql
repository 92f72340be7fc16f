WITH @panel@, @links@
SELECT 'refinancing' AS source, month, reason, count(DISTINCT new_loan_id) AS loans FROM hidden_refi GROUP BY 2, 3
UNION ALL SELECT 'restructuring', month, reason, count(DISTINCT new_loan_id) FROM hidden_restr GROUP BY 2, 3
UNION ALL SELECT 'uneven', month, reason, count(DISTINCT loan_id) FROM uneven GROUP BY 2, 3
UNION ALL SELECT 'term_change', month, reason, count(DISTINCT loan_id) FROM term_changes GROUP BY 2, 3
UNION ALL SELECT 'principal_increase', month, reason, count(DISTINCT loan_id) FROM principal_up GROUP BY 2, 3
