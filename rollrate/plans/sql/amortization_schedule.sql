WITH @panel@, @schedule@
SELECT loan_id, amount, disbursed_on, rate, matures_on, k, due_on, opening, principal_due, interest_due FROM schedule
