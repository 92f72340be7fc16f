WITH @panel@, @links@
SELECT client_id, old_loan_id, new_loan_id, month, new_restructured, new_refinanced, old_arrears_days,
       old_matures_on
FROM links
