WITH @panel@,
long AS (
    SELECT 'principal' AS column_name, CAST(principal AS DOUBLE) AS v FROM panel
    UNION ALL SELECT 'disbursed_amount', CAST(disbursed_amount AS DOUBLE) FROM panel
    UNION ALL SELECT 'arrears_days', CAST(arrears_days AS DOUBLE) FROM panel
    UNION ALL SELECT 'nominal_rate', CAST(nominal_rate AS DOUBLE) FROM panel
    UNION ALL SELECT 'accrued_interest', CAST(accrued_interest AS DOUBLE) FROM panel
)
SELECT column_name, count(*) AS n, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS max, avg(v) AS mean
FROM long WHERE v IS NOT NULL GROUP BY 1
