WITH @panel@, @links@,
declared AS (
    SELECT loan_id, previous_loan_id, month, restructured OR refinanced AS reported
    FROM panel
    WHERE trim(previous_loan_id) <> '' AND previous_loan_id <> 'NULL' AND previous_loan_id <> loan_id
),
first_declared AS (
    SELECT * FROM declared d
    WHERE month = (SELECT min(e.month) FROM declared e WHERE e.loan_id = d.loan_id AND e.previous_loan_id = d.previous_loan_id)
),
before AS (
    SELECT d.loan_id, d.previous_loan_id, max(p.month) AS previous_month
    FROM first_declared d JOIN panel p ON p.loan_id = d.previous_loan_id AND p.month < d.month
    GROUP BY 1, 2
)
SELECT d.loan_id, d.previous_loan_id, d.month, b.previous_month, p.principal AS previous_principal,
       p.arrears_days AS previous_arrears_days, d.reported,
       EXISTS (SELECT 1 FROM links l WHERE l.old_loan_id = d.previous_loan_id AND l.new_loan_id = d.loan_id) AS detected
FROM first_declared d
LEFT JOIN before b ON b.loan_id = d.loan_id AND b.previous_loan_id = d.previous_loan_id
LEFT JOIN panel p ON p.loan_id = b.previous_loan_id AND p.month = b.previous_month
