WITH @text@
SELECT month, loan_id, client_id, principal, arrears_days, source_row FROM text_rows
