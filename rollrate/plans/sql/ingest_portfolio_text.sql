WITH @text@
SELECT month, loan_id, client_id, currency, disbursed_on, disbursed_amount, matures_on, arrears_days, principal,
       nominal_rate, accrued_interest, collateral, restructured, refinanced, in_moratorium, in_grace, source_row
FROM text_rows
