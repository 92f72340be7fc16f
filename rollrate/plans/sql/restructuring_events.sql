WITH @panel@, @links@
SELECT loan_id, month, old_loan_id, reason FROM restr_events
