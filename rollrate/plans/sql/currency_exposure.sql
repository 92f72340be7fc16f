WITH @panel@, @rates@, @exposure@
SELECT month, currency, sum(principal) AS principal, sum(principal_lcy) AS principal_lcy,
       sum(principal_fcy) AS principal_fcy, count(*) FILTER (WHERE fx_rate IS NULL) AS missing_rate
FROM reporting GROUP BY 1, 2
