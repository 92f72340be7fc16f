WITH @panel@, @states@
SELECT s.loan_id, s.month, s.bucket, p.bucket AS prev_bucket, n.bucket AS next_bucket,
       p.principal AS prev_principal, n.principal AS next_principal,
       p.collateral AS prev_collateral, n.collateral AS next_collateral, n.loan_id IS NOT NULL AS has_next
FROM states s
LEFT JOIN states p ON p.loan_id = s.loan_id AND p.mi = s.mi - 1
LEFT JOIN states n ON n.loan_id = s.loan_id AND n.mi = s.mi + 1
