WITH @panel@, @rates@, @exposure@, @states@, @pairs@
SELECT x.month, x.from_state, x.to_state, x.loans, x.principal_lcy,
       x.loans / sum(x.loans) OVER (PARTITION BY x.month, x.from_state) AS share
FROM (
    SELECT q.month, q.from_state, q.to_state, count(*) AS loans, coalesce(sum(e.principal_lcy), 0.0) AS principal_lcy
    FROM ifrs_pairs q JOIN exposure e ON e.loan_id = q.loan_id AND e.month = q.month
    GROUP BY 1, 2, 3
) x
