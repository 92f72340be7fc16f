WITH @panel@, @text@
SELECT month, loan_id, client_id, currency, disbursed_on, disbursed_amount, matures_on, arrears_days, principal,
       nominal_rate, accrued_interest, collateral, restructured, refinanced, in_moratorium, in_grace, 'text' AS origin
FROM text_rows
UNION ALL
SELECT month, loan_id, client_id, currency, disbursed_on, disbursed_amount, matures_on, arrears_days, principal,
       nominal_rate, accrued_interest, collateral, restructured, refinanced, in_moratorium, in_grace, 'panel'
FROM panel p
WHERE NOT EXISTS (SELECT 1 FROM text_rows t WHERE t.loan_id = p.loan_id AND t.month = p.month)
