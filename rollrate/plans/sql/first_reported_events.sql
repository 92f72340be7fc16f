WITH @panel@
SELECT loan_id, month, restructured, refinanced, 1 AS event_count
FROM panel p
WHERE (restructured OR refinanced)
  AND month = (SELECT min(month) FROM panel q WHERE q.loan_id = p.loan_id AND (q.restructured OR q.refinanced))
