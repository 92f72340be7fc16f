WITH @panel@, @links@
SELECT client_id, new_loan_id, old_loan_id, month, reason FROM hidden_refi
