WITH @panel@, @links@
SELECT new_loan_id, month, old_loan_id, old_ever_restructured, old_ever_refinanced FROM pred
