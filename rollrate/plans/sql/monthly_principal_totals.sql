WITH @panel@, @rates@, @exposure@,
wo AS (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, sum(principal_at_writeoff) AS wo
    FROM writeoff_records GROUP BY 1
)
SELECT last_day(e.month) AS month_end, sum(e.principal) AS principal, sum(e.principal_lcy) AS principal_lcy,
       coalesce(any_value(w.wo), 0.0) AS written_off_principal
FROM exposure e LEFT JOIN wo w ON w.month = e.month
GROUP BY e.month
