SELECT 'loan_snapshots' AS table_name, CAST(date_trunc('month', report_date) AS DATE) AS month, count(*) AS rows
FROM loan_snapshots GROUP BY 2
UNION ALL
SELECT 'writeoff_records', CAST(date_trunc('month', report_date) AS DATE), count(*) FROM writeoff_records GROUP BY 2
UNION ALL
SELECT 'fx_quotes', CAST(date_trunc('month', report_date) AS DATE), count(*) FROM fx_quotes GROUP BY 2
