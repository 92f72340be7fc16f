WITH @panel@, @schedule@
SELECT p.loan_id, p.month, coalesce(sum(s.principal_due), 0.0) AS expected
FROM panel p
LEFT JOIN schedule s
  ON s.loan_id = p.loan_id AND s.amount = round_even(p.disbursed_amount, 2) AND s.disbursed_on = p.disbursed_on
 AND s.rate = round_even(p.nominal_rate, 6) AND s.matures_on = p.matures_on
 AND year(s.due_on) * 12 + month(s.due_on) BETWEEN p.mi - 10 AND p.mi
 AND year(s.due_on) * 12 + month(s.due_on) > (SELECT t0_mi FROM bounds)
GROUP BY p.loan_id, p.month
