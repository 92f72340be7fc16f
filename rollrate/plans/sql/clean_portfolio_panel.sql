WITH @panel@
SELECT month, loan_id, client_id, client_type, branch, product, sector, currency, disbursed_on, disbursed_amount,
       matures_on, arrears_days, principal, nominal_rate, rate_type, accrued_interest, accrued_penalty, collateral,
       restructured, refinanced, in_moratorium, in_grace, regulator_class, source_file, source_row
FROM panel
