new_loans AS (SELECT * FROM panel WHERE month = CAST(date_trunc('month', disbursed_on) AS DATE)),
links AS (
    SELECT o.client_id, o.loan_id AS old_loan_id, n.loan_id AS new_loan_id, n.month,
           n.restructured AS new_restructured, n.refinanced AS new_refinanced,
           o.arrears_days AS old_arrears_days, o.matures_on AS old_matures_on, o.month AS old_month
    FROM panel o
    JOIN new_loans n ON n.client_id = o.client_id AND n.mi = o.mi + 1 AND n.loan_id <> o.loan_id
    WHERE o.principal > 0
),
ever AS (SELECT loan_id, bool_or(restructured) AS er, bool_or(refinanced) AS ef FROM panel GROUP BY 1),
pred AS (
    SELECT x.new_loan_id, x.month, x.old_loan_id,
           coalesce(e.er, false) AS old_ever_restructured, coalesce(e.ef, false) AS old_ever_refinanced
    FROM (SELECT new_loan_id, month, min(old_loan_id) AS old_loan_id FROM links GROUP BY 1, 2) x
    LEFT JOIN ever e ON e.loan_id = x.old_loan_id
),
link_groups AS (
    SELECT l.*, p.old_ever_restructured, p.old_ever_refinanced,
           date_diff('day', last_day(l.old_month), l.old_matures_on) AS old_days
    FROM links l JOIN pred p USING (new_loan_id, month)
),
refi_fire AS (
    SELECT DISTINCT client_id, month FROM (
        SELECT client_id, month, old_ever_refinanced AS f,
               CASE WHEN count(*) = count(old_arrears_days) THEN max(old_arrears_days) END AS a,
               CASE WHEN count(*) = count(old_days) THEN max(old_days) END AS d
        FROM link_groups GROUP BY 1, 2, 3)
    WHERE (a BETWEEN 1 AND 30 AND d > 60) OR f
),
restr_fire AS (
    SELECT client_id, month, max(reason) AS reason FROM (
        SELECT client_id, month,
               CASE WHEN f THEN 11 WHEN a > 30 THEN 9 END AS reason
        FROM (SELECT client_id, month, old_ever_restructured AS f,
                     CASE WHEN count(*) = count(old_arrears_days) THEN max(old_arrears_days) END AS a
              FROM link_groups GROUP BY 1, 2, 3))
    WHERE reason IS NOT NULL GROUP BY 1, 2
),
hidden_refi AS (
    SELECT l.client_id, l.new_loan_id, l.old_loan_id, l.month, 2 AS reason
    FROM links l JOIN refi_fire USING (client_id, month)
    WHERE NOT l.new_restructured AND NOT l.new_refinanced
),
hidden_restr AS (
    SELECT l.client_id, l.new_loan_id, l.old_loan_id, l.month, r.reason
    FROM links l JOIN restr_fire r USING (client_id, month)
    WHERE NOT l.new_restructured
),
uneven AS (
    SELECT n.loan_id, n.month, p.old_loan_id, 6 AS reason
    FROM new_loans n LEFT JOIN pred p ON p.new_loan_id = n.loan_id AND p.month = n.month
    WHERE NOT n.restructured
      AND n.loan_id IN (SELECT loan_id FROM panel WHERE disbursed_amount <> floor(disbursed_amount))
),
term_changes AS (
    SELECT c.loan_id, c.month, 7 AS reason
    FROM panel c JOIN panel p ON p.loan_id = c.loan_id AND p.mi = c.mi - 1
    WHERE coalesce(NOT c.restructured AND c.matures_on > CAST(p.matures_on + to_months(2) AS DATE), false)
       OR coalesce(c.rate_type = 'Fixed' AND c.nominal_rate < 0.99 * p.nominal_rate, false)
       OR coalesce(c.nominal_rate > 1.01 * p.nominal_rate AND c.arrears_days > 30, false)
),
restr_union AS (
    SELECT new_loan_id AS loan_id, month, old_loan_id, reason FROM hidden_restr
    UNION ALL SELECT loan_id, month, old_loan_id, reason FROM uneven
),
restr_best AS (
    SELECT b.loan_id, b.month, min(u.old_loan_id) AS old_loan_id, b.reason
    FROM (SELECT loan_id, month, max(reason) AS reason FROM restr_union GROUP BY 1, 2) b
    JOIN restr_union u ON u.loan_id = b.loan_id AND u.month = b.month AND u.reason = b.reason
    GROUP BY b.loan_id, b.month, b.reason
),
restr_events AS (
    SELECT loan_id, month, old_loan_id, reason FROM restr_best
    UNION ALL
    SELECT t.loan_id, t.month, NULL, 7 FROM term_changes t
    WHERE NOT EXISTS (SELECT 1 FROM restr_best b WHERE b.loan_id = t.loan_id AND b.month = t.month)
),
principal_up AS (
    SELECT c.loan_id, c.month,
           CASE WHEN coalesce(p.arrears_days, 0) > 30 THEN 8 ELSE 1 END AS reason,
           c.product IS DISTINCT FROM 'Corporate overdraft' AS potential_refinanced,
           coalesce(p.arrears_days, 0) > 30 AND c.product IS DISTINCT FROM 'Corporate overdraft' AS potential_restructured,
           0 AS event_count
    FROM panel c LEFT JOIN panel p ON p.loan_id = c.loan_id AND p.mi = c.mi - 1
    WHERE c.principal - 1 > coalesce(p.principal, 0) AND coalesce(p.arrears_days, 0) > 0
)
