candidates AS (
    SELECT *, CAST(date_trunc('month', report_date) AS DATE) AS m,
           max((source_file, source_row)) OVER (PARTITION BY loan_id, date_trunc('month', report_date)) AS top
    FROM loan_snapshots
    WHERE client_id IS NOT NULL
),
merged AS (
    SELECT loan_id, m, source_file, source_row, max(report_date) AS report_date, max(client_id) AS client_id,
           max(client_type) AS client_type, max(branch) AS branch, max(product) AS product, max(sector) AS sector,
           max(sub_sector) AS sub_sector, max(currency) AS currency, max(disbursed_on) AS disbursed_on,
           max(disbursed_amount) AS disbursed_amount, max(matures_on) AS matures_on, max(arrears_days) AS arrears_days,
           max(principal) AS principal, max(nominal_rate) AS nominal_rate, max(rate_type) AS rate_type,
           max(accrued_interest) AS accrued_interest, max(accrued_penalty) AS accrued_penalty,
           max(collateral) AS collateral, max(restructured) AS restructured, max(refinanced) AS refinanced,
           max(in_moratorium) AS in_moratorium, max(in_grace) AS in_grace, max(regulator_class) AS regulator_class,
           max(restructuring_count) AS restructuring_count, max(previous_loan_id) AS previous_loan_id
    FROM candidates
    WHERE (source_file, source_row) = top
    GROUP BY loan_id, m, source_file, source_row
),
panel AS (
    SELECT m AS month, loan_id, client_id,
           split_part(ltrim(client_type), ' ', 1) AS client_type, branch, product, sector, sub_sector, currency,
           disbursed_on, disbursed_amount, matures_on, arrears_days, coalesce(principal, 0) AS principal,
           nominal_rate, coalesce(rate_type, 'Fixed') AS rate_type,
           coalesce(accrued_interest, 0) AS accrued_interest, coalesce(accrued_penalty, 0) AS accrued_penalty,
           coalesce(collateral, 0) AS collateral,
           coalesce(restructured IN ('Yes', 'YES'), false) AS restructured,
           coalesce(refinanced IN ('Yes', 'YES'), false) AS refinanced,
           coalesce(in_moratorium IN ('Yes', 'YES'), false) AS in_moratorium,
           coalesce(in_grace IN ('Yes', 'YES'), false) AS in_grace,
           regulator_class, restructuring_count, previous_loan_id, source_file, source_row,
           year(m) * 12 + month(m) AS mi
    FROM merged
),
bounds AS (SELECT min(month) AS t0, max(month) AS tn, min(mi) AS t0_mi FROM panel)
