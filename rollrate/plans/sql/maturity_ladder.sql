WITH @panel@, @states@, @schedule@,
open_loans AS (SELECT * FROM states WHERE month = (SELECT tn FROM bounds) AND principal > 0 AND bucket <> 18),
remaining AS (
    SELECT o.loan_id, o.currency, o.principal, CAST(date_trunc('month', s.due_on) AS DATE) AS due_month, s.principal_due, s.interest_due,
           sum(s.principal_due) OVER (PARTITION BY o.loan_id) AS planned
    FROM open_loans o
    JOIN schedule s ON s.loan_id = o.loan_id AND s.amount = round_even(o.disbursed_amount, 2) AND s.disbursed_on = o.disbursed_on
                   AND s.rate = round_even(o.nominal_rate, 6) AND s.matures_on = o.matures_on
    WHERE s.due_on > last_day(o.month)
),
due AS (
    SELECT loan_id, currency, due_month, principal_due * principal / planned AS principal_due, interest_due * principal / planned AS interest_due
    FROM remaining WHERE planned > 0
    UNION ALL
    SELECT loan_id, currency, month, principal, 0.0 FROM open_loans
    WHERE loan_id NOT IN (SELECT loan_id FROM remaining WHERE planned > 0)
)
SELECT currency, due_month, count(DISTINCT loan_id) AS loans, sum(principal_due) AS principal_due, sum(interest_due) AS interest_due
FROM due GROUP BY 1, 2
