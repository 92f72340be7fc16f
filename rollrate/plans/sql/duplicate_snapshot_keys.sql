WITH keyed AS (SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, * FROM loan_snapshots),
dup AS (
    SELECT loan_id, month, count(*) AS rows, count(DISTINCT source_file) AS files
    FROM keyed GROUP BY 1, 2 HAVING count(*) > 1
),
distinct_rows AS (SELECT loan_id, month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM keyed) GROUP BY 1, 2)
SELECT d.loan_id, d.month, d.rows, r.distinct_rows, d.files FROM dup d JOIN distinct_rows r USING (loan_id, month)
