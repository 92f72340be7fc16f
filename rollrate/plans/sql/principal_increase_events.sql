WITH @panel@, @links@
SELECT loan_id, month, reason, potential_refinanced, potential_restructured, event_count FROM principal_up
