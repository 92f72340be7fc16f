WITH @panel@,
history AS (
    SELECT p.loan_id, p.month, p.mi, p.disbursed_on, g.i,
           coalesce(a.principal, 0) - coalesce(b.principal, 0) AS repaid
    FROM panel p CROSS JOIN range(1, 11) g(i)
    LEFT JOIN panel a ON a.loan_id = p.loan_id AND a.mi = p.mi - g.i
    LEFT JOIN panel b ON b.loan_id = p.loan_id AND b.mi = p.mi - g.i + 1
)
SELECT loan_id, month,
       coalesce(sum(repaid) FILTER (WHERE repaid > 0
                AND disbursed_on <= last_day(CAST(month - to_months(CAST(i AS INTEGER)) AS DATE))
                AND mi - i > (SELECT t0_mi FROM bounds)), 0.0) AS repaid
FROM history GROUP BY 1, 2
