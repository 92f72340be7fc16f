fxm AS (SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, currency, report_date, fx_rate FROM fx_quotes),
local_ccy AS (
    SELECT DISTINCT currency FROM loan_snapshots
    WHERE currency IS NOT NULL AND currency NOT IN (SELECT currency FROM fx_quotes)
),
rates AS (
    SELECT f.month, f.currency, min(f.fx_rate) AS fx_rate
    FROM fxm f
    JOIN (SELECT month, currency, max(report_date) AS d FROM fxm GROUP BY 1, 2) l
      ON l.month = f.month AND l.currency = f.currency AND l.d = f.report_date
    GROUP BY 1, 2
    UNION ALL
    SELECT m.month, c.currency, 1.0 FROM (SELECT DISTINCT month FROM fxm) m, local_ccy c
)
