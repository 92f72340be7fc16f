WITH @panel@, @states@,
aged AS (
    SELECT CAST(date_trunc('month', disbursed_on) AS DATE) AS cohort, principal, bucket,
           CASE WHEN CAST(disbursed_on + to_months(d) AS DATE) > last_day(month) THEN d - 1 ELSE d END AS age
    FROM (SELECT *, (year(month) * 12 + month(month)) - (year(disbursed_on) * 12 + month(disbursed_on)) AS d
          FROM states WHERE disbursed_on IS NOT NULL)
)
SELECT cohort, CAST(age AS INTEGER) AS age, sum(principal) AS outstanding,
       sum(CASE WHEN bucket >= 7 THEN principal ELSE 0.0 END) AS non_performing,
       CASE WHEN sum(principal) <> 0 THEN sum(CASE WHEN bucket >= 7 THEN principal ELSE 0.0 END) / sum(principal) END AS ratio
FROM aged GROUP BY 1, 2
