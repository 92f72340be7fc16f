wod AS (
    SELECT w.loan_id, min(w.written_off_on) AS written_off_on, f.d AS first_report_date
    FROM writeoff_records w
    JOIN (SELECT loan_id, min(report_date) AS d FROM writeoff_records GROUP BY 1) f
      ON f.loan_id = w.loan_id AND f.d = w.report_date
    GROUP BY w.loan_id, f.d
),
raw_states AS (
    SELECT p.*, w.written_off_on,
           CASE WHEN p.principal <= 1 THEN 1
                WHEN p.arrears_days > 360 THEN 16
                WHEN p.arrears_days > 0 THEN CAST(ceil(p.arrears_days / 30.0) AS INTEGER) + 3
                ELSE 2 END AS raw_bucket
    FROM panel p LEFT JOIN wod w USING (loan_id)
),
overridden AS (
    SELECT *, CASE WHEN in_moratorium OR in_grace THEN 3
                   WHEN CAST(date_trunc('month', written_off_on) AS DATE) = month THEN 18
                   ELSE raw_bucket END AS b
    FROM raw_states
),
first_wo AS (SELECT loan_id, min(month) AS first_wo FROM overridden WHERE b = 18 GROUP BY 1),
states AS (
    SELECT o.*, f.first_wo, CASE WHEN o.month >= f.first_wo THEN 18 ELSE o.b END AS bucket
    FROM overridden o LEFT JOIN first_wo f USING (loan_id)
)
