WITH @panel@, @schedule@
SELECT loan_id, amount, disbursed_on, rate, matures_on, count(*) AS instalments, sum(principal_due) AS principal_total,
       sum(interest_due) AS interest_total, amount - sum(principal_due) AS shortfall
FROM schedule GROUP BY 1, 2, 3, 4, 5
