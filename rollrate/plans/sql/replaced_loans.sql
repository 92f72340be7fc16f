WITH @panel@, @links@,
successors AS (
    SELECT l.old_loan_id AS loan_id, l.month, min(l.new_loan_id) AS successor_id
    FROM links l
    WHERE (l.new_restructured OR l.new_refinanced)
      AND EXISTS (SELECT 1 FROM panel p WHERE p.loan_id = l.old_loan_id AND p.month = l.month)
    GROUP BY 1, 2
)
SELECT s.loan_id, s.month, s.successor_id, CASE WHEN n.restructured THEN 10 ELSE 3 END AS reason,
       5 AS status, 1 AS event_count
FROM successors s JOIN panel n ON n.loan_id = s.successor_id AND n.month = s.month
