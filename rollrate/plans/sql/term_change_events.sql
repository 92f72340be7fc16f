WITH @panel@, @links@
SELECT loan_id, month, reason FROM term_changes
