WITH @panel@, @states@, @pairs@,
p1 AS (SELECT i AS s, j, v FROM chain),
p2 AS (SELECT a.s, c.j, sum(a.v * c.v) AS v FROM p1 a JOIN chain c ON c.i = a.j GROUP BY a.s, c.j),
p3 AS (SELECT a.s, c.j, sum(a.v * c.v) AS v FROM p2 a JOIN chain c ON c.i = a.j GROUP BY a.s, c.j),
p4 AS (SELECT a.s, c.j, sum(a.v * c.v) AS v FROM p3 a JOIN chain c ON c.i = a.j GROUP BY a.s, c.j),
p5 AS (SELECT a.s, c.j, sum(a.v * c.v) AS v FROM p4 a JOIN chain c ON c.i = a.j GROUP BY a.s, c.j),
p6 AS (SELECT a.s, c.j, sum(a.v * c.v) AS v FROM p5 a JOIN chain c ON c.i = a.j GROUP BY a.s, c.j),
p7 AS (SELECT a.s, c.j, sum(a.v * c.v) AS v FROM p6 a JOIN chain c ON c.i = a.j GROUP BY a.s, c.j),
p8 AS (SELECT a.s, c.j, sum(a.v * c.v) AS v FROM p7 a JOIN chain c ON c.i = a.j GROUP BY a.s, c.j),
p9 AS (SELECT a.s, c.j, sum(a.v * c.v) AS v FROM p8 a JOIN chain c ON c.i = a.j GROUP BY a.s, c.j),
p10 AS (SELECT a.s, c.j, sum(a.v * c.v) AS v FROM p9 a JOIN chain c ON c.i = a.j GROUP BY a.s, c.j),
p11 AS (SELECT a.s, c.j, sum(a.v * c.v) AS v FROM p10 a JOIN chain c ON c.i = a.j GROUP BY a.s, c.j),
p12 AS (SELECT a.s, c.j, sum(a.v * c.v) AS v FROM p11 a JOIN chain c ON c.i = a.j GROUP BY a.s, c.j),
observed AS (SELECT DISTINCT i AS s FROM chain WHERE m > 0),
all_powers AS (
    SELECT 1 AS horizon, s, j, v FROM p1
    UNION ALL SELECT 2 AS horizon, s, j, v FROM p2
    UNION ALL SELECT 3 AS horizon, s, j, v FROM p3
    UNION ALL SELECT 4 AS horizon, s, j, v FROM p4
    UNION ALL SELECT 5 AS horizon, s, j, v FROM p5
    UNION ALL SELECT 6 AS horizon, s, j, v FROM p6
    UNION ALL SELECT 7 AS horizon, s, j, v FROM p7
    UNION ALL SELECT 8 AS horizon, s, j, v FROM p8
    UNION ALL SELECT 9 AS horizon, s, j, v FROM p9
    UNION ALL SELECT 10 AS horizon, s, j, v FROM p10
    UNION ALL SELECT 11 AS horizon, s, j, v FROM p11
    UNION ALL SELECT 12 AS horizon, s, j, v FROM p12
)
SELECT CAST(s.s AS INTEGER) AS start_state, CAST(p.horizon AS INTEGER) AS horizon,
       CASE WHEN s.s IN (SELECT s FROM observed) THEN sum(p.v) FILTER (WHERE p.j IN (7, 8)) END AS pd
FROM range(2, 7) s(s) JOIN all_powers p ON p.s = s.s
GROUP BY s.s, p.horizon
