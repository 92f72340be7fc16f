WITH @panel@, @rates@, @exposure@
SELECT loan_id, month, fcy_rate, principal_fcy, interest_fcy FROM reporting
