WITH @rates@,
first_record AS (
    SELECT loan_id, min(written_off_on) AS written_off_on
    FROM writeoff_records w
    WHERE report_date = (SELECT min(report_date) FROM writeoff_records v WHERE v.loan_id = w.loan_id)
    GROUP BY 1
),
written AS (
    SELECT loan_id, max(principal_at_writeoff) AS written
    FROM writeoff_records w
    WHERE report_date = (SELECT min(report_date) FROM writeoff_records v
                         WHERE v.loan_id = w.loan_id AND v.principal_at_writeoff IS NOT NULL)
    GROUP BY 1
),
priced_in AS (
    SELECT loan_id, min(currency) AS currency
    FROM writeoff_records w
    WHERE report_date = (SELECT min(report_date) FROM writeoff_records v WHERE v.loan_id = w.loan_id AND v.currency IS NOT NULL)
    GROUP BY 1
),
owed AS (
    SELECT loan_id, min(principal) AS owed
    FROM writeoff_records w
    WHERE report_date = (SELECT max(report_date) FROM writeoff_records v WHERE v.loan_id = w.loan_id AND v.principal IS NOT NULL)
    GROUP BY 1
),
loans AS (
    SELECT CAST(date_trunc('month', f.written_off_on) AS DATE) AS month, written, owed, currency
    FROM first_record f LEFT JOIN written USING (loan_id) LEFT JOIN priced_in USING (loan_id) LEFT JOIN owed USING (loan_id)
    WHERE f.written_off_on IS NOT NULL
),
totals AS (
    SELECT l.month, count(*) AS loans,
           coalesce(sum(l.written * r.fx_rate) FILTER (l.owed IS NOT NULL), 0) AS principal_lcy,
           coalesce(sum(greatest(l.written - l.owed, 0) * r.fx_rate) FILTER (l.written IS NOT NULL AND l.owed IS NOT NULL), 0) AS recovered_lcy
    FROM loans l LEFT JOIN rates r ON r.month = l.month AND r.currency = l.currency
    GROUP BY 1
)
SELECT month, loans, principal_lcy, recovered_lcy,
       CASE WHEN principal_lcy <> 0 THEN recovered_lcy / principal_lcy END AS recovered_share
FROM totals
