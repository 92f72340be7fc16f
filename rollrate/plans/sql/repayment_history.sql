WITH @panel@
SELECT p.loan_id, p.month, CAST(g.i AS INTEGER) AS lag, coalesce(a.principal, 0) - coalesce(b.principal, 0) AS repaid
FROM panel p CROSS JOIN range(1, 11) g(i)
LEFT JOIN panel a ON a.loan_id = p.loan_id AND a.mi = p.mi - g.i
LEFT JOIN panel b ON b.loan_id = p.loan_id AND b.mi = p.mi - g.i + 1
