WITH @panel@, @rates@, @exposure@
SELECT e.loan_id, e.month, n.principal * e.fx_rate AS next_principal_lcy
FROM exposure e LEFT JOIN panel n ON n.loan_id = e.loan_id AND n.mi = e.mi + 1
