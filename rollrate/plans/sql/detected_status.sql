WITH @panel@, @links@,
touched AS (
    SELECT new_loan_id AS loan_id, month, 1 AS place, '' AS other, reason, 'H' AS kind FROM hidden_refi
    UNION ALL SELECT old_loan_id, month, 1, '', reason, 'H' FROM hidden_refi
    UNION ALL SELECT loan_id, month, 2, '', reason, 'R' FROM restr_events
    UNION ALL SELECT old_loan_id, month, 3, loan_id, reason, 'R' FROM restr_events WHERE old_loan_id IS NOT NULL
),
marks AS (
    SELECT loan_id, month, bool_or(kind = 'H') AS h, bool_or(kind = 'R') AS r FROM touched GROUP BY 1, 2
),
reasons AS (
    SELECT loan_id, month, reason FROM touched
    QUALIFY row_number() OVER (PARTITION BY loan_id, month ORDER BY place DESC, other) = 1
),
replaced AS (
    SELECT l.old_loan_id AS loan_id, l.month,
           CASE WHEN arg_min(l.new_restructured, l.new_loan_id) THEN 10 ELSE 3 END AS reason
    FROM links l WHERE l.new_restructured OR l.new_refinanced GROUP BY 1, 2
),
first_reports AS (SELECT loan_id, min(month) AS month FROM panel WHERE restructured OR refinanced GROUP BY 1),
own AS (
    SELECT p.loan_id, p.month, x.reason AS last_reason,
           CASE WHEN p.restructured THEN 5
                WHEN (coalesce(m.r, false) OR coalesce(u.potential_restructured, false)) AND NOT revolving THEN 4
                WHEN p.refinanced THEN 3
                WHEN (coalesce(m.h, false) OR coalesce(u.potential_refinanced, false)) AND NOT revolving THEN 2
                ELSE 1 END AS own_status,
           CASE WHEN u.reason IS NOT NULL AND NOT revolving THEN u.reason ELSE r.reason END AS own_reason,
           coalesce(m.h OR m.r, false) OR f.loan_id IS NOT NULL OR x.loan_id IS NOT NULL AS event
    FROM (SELECT *, coalesce(product = 'Corporate overdraft', false) AS revolving FROM panel) p
    LEFT JOIN marks m ON m.loan_id = p.loan_id AND m.month = p.month
    LEFT JOIN reasons r ON r.loan_id = p.loan_id AND r.month = p.month
    LEFT JOIN principal_up u ON u.loan_id = p.loan_id AND u.month = p.month
    LEFT JOIN first_reports f ON f.loan_id = p.loan_id AND f.month = p.month
    LEFT JOIN replaced x ON x.loan_id = p.loan_id AND x.month = p.month
)
SELECT loan_id, month, CASE WHEN last_reason IS NOT NULL THEN 5 ELSE own_status END AS status,
       coalesce(last_reason, CASE own_status WHEN 5 THEN 11 WHEN 3 THEN 4 ELSE own_reason END) AS reason,
       CASE WHEN event THEN 1 ELSE 0 END AS event_count
FROM own
