ifrs_pairs AS (
    SELECT s.loan_id, s.month, s.currency, s.principal,
           CASE WHEN s.bucket <= 6 THEN s.bucket WHEN s.bucket <= 16 THEN 7 ELSE 8 END AS from_state,
           CASE WHEN n.loan_id IS NULL THEN (CASE WHEN s.bucket >= 16 THEN 8 ELSE 1 END)
                WHEN n.bucket <= 6 THEN n.bucket WHEN n.bucket <= 16 THEN 7 ELSE 8 END AS to_state
    FROM states s
    LEFT JOIN states n ON n.loan_id = s.loan_id AND n.mi = s.mi + 1
    WHERE s.month < (SELECT tn FROM bounds)
),
matrix AS (
    SELECT g.from_state, g.to_state, coalesce(c.n, 0) AS n,
           CASE WHEN sum(coalesce(c.n, 0)) OVER (PARTITION BY g.from_state) > 0
                THEN coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.from_state) END AS p
    FROM (SELECT a.i AS from_state, b.i AS to_state FROM range(1, 9) a(i), range(1, 9) b(i)) g
    LEFT JOIN (SELECT from_state, to_state, count(*) AS n FROM ifrs_pairs GROUP BY 1, 2) c
      USING (from_state, to_state)
),
chain AS (
    SELECT from_state AS i, to_state AS j,
           CASE WHEN from_state IN (1, 8) OR max(CASE WHEN p IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY from_state) = 1
                THEN CASE WHEN from_state = to_state THEN 1.0 ELSE 0.0 END
                ELSE p END AS v,
           sum(n) OVER (PARTITION BY from_state) AS m
    FROM matrix
)
