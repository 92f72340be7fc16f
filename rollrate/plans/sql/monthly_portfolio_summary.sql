WITH @panel@, @rates@, @exposure@, @states@
SELECT s.month, count(*) AS loans, count(DISTINCT s.client_id) AS clients,
       coalesce(sum(e.principal_lcy), 0.0) AS principal_lcy,
       coalesce(sum(e.principal_lcy) FILTER (WHERE s.bucket >= 5), 0.0) AS par30_lcy,
       coalesce(sum(e.principal_lcy) FILTER (WHERE s.bucket >= 7), 0.0) AS npl_lcy,
       count(*) FILTER (WHERE s.bucket = 18) AS written_off
FROM states s JOIN exposure e ON e.loan_id = s.loan_id AND e.month = s.month
GROUP BY 1
