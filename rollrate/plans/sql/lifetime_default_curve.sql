WITH @panel@, @states@,
firsts AS (
    SELECT loan_id, product, disbursed_on, mi AS start, bucket, year(disbursed_on) * 12 + month(disbursed_on) AS opened
    FROM states QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY month) = 1
),
ends AS (SELECT loan_id, min(mi) AS at, arg_min(bucket, mi) AS bucket FROM states WHERE bucket = 1 OR bucket >= 7 GROUP BY 1),
lasts AS (SELECT loan_id, max(mi) AS at, max(month) = (SELECT tn FROM bounds) AS seen FROM states GROUP BY 1),
spans AS (
    SELECT f.product, f.start - opened AS first_age,
           CASE WHEN e.at IS NOT NULL THEN e.at WHEN l.seen THEN l.at ELSE l.at + 1 END - opened AS end_age,
           CASE WHEN e.bucket >= 7 THEN 'default' WHEN e.at IS NULL AND l.seen THEN 'open' ELSE 'repaid' END AS kind
    FROM firsts f JOIN lasts l USING (loan_id) LEFT JOIN ends e ON e.loan_id = f.loan_id
    WHERE f.disbursed_on IS NOT NULL AND f.start >= opened AND f.bucket BETWEEN 2 AND 6
),
counts AS (
    SELECT s.product, a.age, count(*) AS at_risk,
           count(*) FILTER (kind = 'default' AND a.age = end_age) AS defaults,
           count(*) FILTER (kind = 'repaid' AND a.age = end_age) AS repayments
    FROM spans s JOIN range(0, 2000) a(age) ON a.age > s.first_age AND a.age <= s.end_age
    GROUP BY 1, 2
),
shares AS (
    SELECT *, product(1 - (defaults + repayments) / at_risk) OVER (PARTITION BY product ORDER BY age) AS open_share FROM counts
),
steps AS (SELECT *, coalesce(lag(open_share) OVER (PARTITION BY product ORDER BY age), 1) * defaults / at_risk AS newly FROM shares)
SELECT product, CAST(age AS INTEGER) AS age, at_risk, defaults, repayments, open_share,
       sum(newly) OVER (PARTITION BY product ORDER BY age) AS default_share
FROM steps
