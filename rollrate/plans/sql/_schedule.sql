versions AS (
    SELECT loan_id, round_even(disbursed_amount, 2) AS amount, disbursed_on, round_even(nominal_rate, 6) AS rate,
           matures_on, min(month) AS first_month
    FROM panel GROUP BY 1, 2, 3, 4, 5
),
terms AS (
    SELECT *, greatest(CASE WHEN CAST(g + to_months(d) AS DATE) > matures_on THEN d - 1 ELSE d END, 1) AS n, rate / 12 AS r
    FROM (SELECT *, CAST(disbursed_on + to_months(1) AS DATE) AS g,
                 (year(matures_on) * 12 + month(matures_on))
                 - (year(CAST(disbursed_on + to_months(1) AS DATE)) * 12 + month(CAST(disbursed_on + to_months(1) AS DATE))) AS d
          FROM versions
          WHERE amount IS NOT NULL AND disbursed_on IS NOT NULL AND rate IS NOT NULL AND matures_on IS NOT NULL)
),
instalments AS (
    SELECT t.*, k.k,
           CASE WHEN k.k <= 1 THEN t.amount
                WHEN t.r = 0 THEN t.amount * (1 - (k.k - 2) / t.n)
                ELSE t.amount * (pow(1 + t.r, t.n) - pow(1 + t.r, k.k - 2)) / (pow(1 + t.r, t.n) - 1) END AS b_prev,
           CASE WHEN k.k <= 1 THEN t.amount
                WHEN t.r = 0 THEN t.amount * (1 - (k.k - 1) / t.n)
                ELSE t.amount * (pow(1 + t.r, t.n) - pow(1 + t.r, k.k - 1)) / (pow(1 + t.r, t.n) - 1) END AS b_now
    FROM terms t, LATERAL (SELECT unnest(range(1, CAST(t.n AS BIGINT) + 2)) AS k) k
),
schedule AS (
    SELECT loan_id, amount, disbursed_on, rate, matures_on, CAST(k AS INTEGER) AS k,
           CAST(disbursed_on + to_months(CAST(k AS INTEGER)) AS DATE) AS due_on,
           b_prev AS opening,
           CASE WHEN k <= 1 THEN 0.0 ELSE b_prev - b_now END AS principal_due,
           CASE WHEN k <= 1 THEN 0.0 ELSE r * b_prev END AS interest_due
    FROM instalments
    WHERE b_prev >= 1
)
