WITH @panel@, @schedule@
SELECT loan_id, amount, disbursed_on, rate, matures_on, first_month FROM versions
