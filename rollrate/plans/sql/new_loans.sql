WITH @panel@, @links@
SELECT loan_id, client_id, month, disbursed_amount, restructured, refinanced FROM new_loans
