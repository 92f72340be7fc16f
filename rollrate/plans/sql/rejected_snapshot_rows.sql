-- Raw rows without a client.
SELECT source_file, source_row, loan_id, CAST(date_trunc('month', report_date) AS DATE) AS month, principal,
       'missing_client_id' AS reason
FROM loan_snapshots
WHERE client_id IS NULL
