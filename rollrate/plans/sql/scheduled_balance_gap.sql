WITH @panel@, @schedule@
SELECT p.loan_id, p.month, s.opening AS scheduled_opening, s.principal_due, s.interest_due,
       p.principal - s.opening AS gap
FROM panel p
JOIN schedule s
  ON s.loan_id = p.loan_id AND s.amount = round_even(p.disbursed_amount, 2) AND s.disbursed_on = p.disbursed_on
 AND s.rate = round_even(p.nominal_rate, 6) AND s.matures_on = p.matures_on
 AND year(s.due_on) * 12 + month(s.due_on) = p.mi
QUALIFY row_number() OVER (PARTITION BY p.loan_id, p.month ORDER BY s.k) = 1
