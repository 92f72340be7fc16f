WITH @panel@, @rates@, @exposure@, @states@
SELECT month, branch, principal_lcy, par30_lcy,
       CASE WHEN principal_lcy <> 0 THEN par30_lcy / principal_lcy END AS par30_ratio
FROM (
    SELECT s.month, s.branch, coalesce(sum(e.principal_lcy), 0.0) AS principal_lcy,
           coalesce(sum(e.principal_lcy) FILTER (WHERE s.bucket >= 5), 0.0) AS par30_lcy
    FROM states s JOIN exposure e ON e.loan_id = s.loan_id AND e.month = s.month
    GROUP BY 1, 2
)
