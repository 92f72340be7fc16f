WITH @panel@, @states@,
cut AS (SELECT tn, CAST(tn - to_months(12) AS DATE) AS t FROM bounds),
collapsed AS (SELECT *, CASE WHEN bucket <= 6 THEN bucket WHEN bucket <= 16 THEN 7 ELSE 8 END AS state FROM states),
known AS (SELECT * FROM collapsed WHERE month <= (SELECT t FROM cut)),
moves AS (
    SELECT s.state AS i, coalesce(n.state, CASE WHEN s.bucket >= 16 THEN 8 ELSE 1 END) AS j, count(*) AS n
    FROM known s LEFT JOIN known n ON n.loan_id = s.loan_id AND n.mi = s.mi + 1
    WHERE s.month < (SELECT t FROM cut)
    GROUP BY 1, 2
),
seen AS (SELECT i, sum(n) AS total FROM moves GROUP BY 1),
m1 AS (
    SELECT a.i, b.i AS j,
           CASE WHEN a.i IN (1, 8) OR s.total IS NULL THEN CASE WHEN a.i = b.i THEN 1.0 ELSE 0.0 END
                ELSE coalesce(m.n, 0) / s.total END AS v
    FROM range(1, 9) a(i) CROSS JOIN range(1, 9) b(i)
    LEFT JOIN seen s ON s.i = a.i
    LEFT JOIN moves m ON m.i = a.i AND m.j = b.i
),
m2 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM m1 a JOIN m1 b ON b.i = a.j GROUP BY 1, 2),
m4 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM m2 a JOIN m2 b ON b.i = a.j GROUP BY 1, 2),
m8 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM m4 a JOIN m4 b ON b.i = a.j GROUP BY 1, 2),
m12 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM m8 a JOIN m4 b ON b.i = a.j GROUP BY 1, 2),
predictions AS (
    SELECT i AS start_state, CASE WHEN i IN (SELECT i FROM seen) THEN sum(v) END AS predicted
    FROM m12 WHERE i BETWEEN 2 AND 6 AND j IN (7, 8) GROUP BY i
),
outcomes AS (
    SELECT s.state AS start_state, count(*) AS loans,
           count(*) FILTER (CASE WHEN e.loan_id IS NOT NULL THEN e.state IN (7, 8) ELSE l.bucket >= 16 END) AS defaulted
    FROM known s
    LEFT JOIN collapsed e ON e.loan_id = s.loan_id AND e.month = (SELECT tn FROM cut)
    JOIN (SELECT loan_id, arg_max(bucket, month) AS bucket FROM states GROUP BY 1) l ON l.loan_id = s.loan_id
    WHERE s.month = (SELECT t FROM cut)
    GROUP BY 1
)
SELECT CAST(p.start_state AS INTEGER) AS start_state, predicted, coalesce(loans, 0) AS loans, coalesce(defaulted, 0) AS defaulted,
       defaulted / loans AS observed, defaulted / loans - predicted AS gap
FROM predictions p LEFT JOIN outcomes o ON o.start_state = p.start_state
