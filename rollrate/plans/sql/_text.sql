text_cells AS (
    SELECT nullif(report_date, 'NULL') AS report_date, nullif(loan_id, 'NULL') AS loan_id,
           nullif(client_id, 'NULL') AS client_id, nullif(currency, 'NULL') AS currency,
           nullif(disbursed_on, 'NULL') AS disbursed_on, nullif(disbursed_amount, 'NULL') AS disbursed_amount,
           nullif(matures_on, 'NULL') AS matures_on, nullif(arrears_days, 'NULL') AS arrears_days,
           nullif(principal, 'NULL') AS principal, nullif(nominal_rate, 'NULL') AS nominal_rate,
           nullif(accrued_interest, 'NULL') AS accrued_interest, nullif(collateral, 'NULL') AS collateral,
           restructured, refinanced, in_moratorium, in_grace, source_file, source_row
    FROM snapshot_text
),
text_typed AS (
    SELECT CAST(DATE '1899-12-30' + CAST(floor(TRY_CAST(report_date AS DOUBLE)) AS INTEGER) AS DATE) AS report_date,
           loan_id, client_id, currency,
           CAST(DATE '1899-12-30' + CAST(floor(TRY_CAST(disbursed_on AS DOUBLE)) AS INTEGER) AS DATE) AS disbursed_on,
           TRY_CAST(disbursed_amount AS DOUBLE) AS disbursed_amount,
           CAST(DATE '1899-12-30' + CAST(floor(TRY_CAST(matures_on AS DOUBLE)) AS INTEGER) AS DATE) AS matures_on,
           CAST(floor(TRY_CAST(arrears_days AS DOUBLE)) AS INTEGER) AS arrears_days,
           TRY_CAST(principal AS DOUBLE) AS principal, TRY_CAST(nominal_rate AS DOUBLE) AS nominal_rate,
           TRY_CAST(accrued_interest AS DOUBLE) AS accrued_interest, TRY_CAST(collateral AS DOUBLE) AS collateral,
           coalesce(restructured IN ('Yes', 'YES'), false) AS restructured,
           coalesce(refinanced IN ('Yes', 'YES'), false) AS refinanced,
           coalesce(in_moratorium IN ('Yes', 'YES'), false) AS in_moratorium,
           coalesce(in_grace IN ('Yes', 'YES'), false) AS in_grace,
           source_file, source_row
    FROM text_cells
),
text_rejected AS (
    SELECT source_file, source_row, loan_id,
           CASE WHEN loan_id IS NULL THEN 'missing_loan_id' WHEN client_id IS NULL THEN 'missing_client_id'
                ELSE 'missing_report_date' END AS reason
    FROM text_typed WHERE loan_id IS NULL OR client_id IS NULL OR report_date IS NULL
),
text_keyed AS (
    SELECT *, CAST(date_trunc('month', report_date) AS DATE) AS month FROM text_typed
    WHERE loan_id IS NOT NULL AND client_id IS NOT NULL AND report_date IS NOT NULL
),
text_rows AS (
    SELECT k.month, k.loan_id, max(client_id) AS client_id, max(currency) AS currency,
           max(disbursed_on) AS disbursed_on, max(disbursed_amount) AS disbursed_amount,
           max(matures_on) AS matures_on, max(arrears_days) AS arrears_days, max(principal) AS principal,
           max(nominal_rate) AS nominal_rate, max(accrued_interest) AS accrued_interest,
           max(collateral) AS collateral, bool_or(restructured) AS restructured, bool_or(refinanced) AS refinanced,
           bool_or(in_moratorium) AS in_moratorium, bool_or(in_grace) AS in_grace, k.source_row
    FROM text_keyed k
    JOIN (SELECT loan_id, month, max((source_file, source_row)) AS top FROM text_keyed GROUP BY 1, 2) t
      ON t.loan_id = k.loan_id AND t.month = k.month AND t.top = (k.source_file, k.source_row)
    GROUP BY k.month, k.loan_id, k.source_file, k.source_row
)
