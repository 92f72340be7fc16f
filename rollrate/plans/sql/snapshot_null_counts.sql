SELECT 'report_date' AS column_name, count(*) FILTER (WHERE "report_date" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'loan_id' AS column_name, count(*) FILTER (WHERE "loan_id" IS NULL OR "loan_id" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'client_id' AS column_name, count(*) FILTER (WHERE "client_id" IS NULL OR "client_id" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'client_name' AS column_name, count(*) FILTER (WHERE "client_name" IS NULL OR "client_name" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'client_type' AS column_name, count(*) FILTER (WHERE "client_type" IS NULL OR "client_type" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'branch' AS column_name, count(*) FILTER (WHERE "branch" IS NULL OR "branch" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'product' AS column_name, count(*) FILTER (WHERE "product" IS NULL OR "product" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'pledged' AS column_name, count(*) FILTER (WHERE "pledged" IS NULL OR "pledged" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'sector' AS column_name, count(*) FILTER (WHERE "sector" IS NULL OR "sector" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'sub_sector' AS column_name, count(*) FILTER (WHERE "sub_sector" IS NULL OR "sub_sector" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'region' AS column_name, count(*) FILTER (WHERE "region" IS NULL OR "region" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'purpose' AS column_name, count(*) FILTER (WHERE "purpose" IS NULL OR "purpose" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'initial_officer' AS column_name, count(*) FILTER (WHERE "initial_officer" IS NULL OR "initial_officer" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'current_officer' AS column_name, count(*) FILTER (WHERE "current_officer" IS NULL OR "current_officer" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'group_loan' AS column_name, count(*) FILTER (WHERE "group_loan" IS NULL OR "group_loan" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'group_id' AS column_name, count(*) FILTER (WHERE "group_id" IS NULL OR "group_id" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'sub_group_id' AS column_name, count(*) FILTER (WHERE "sub_group_id" IS NULL OR "sub_group_id" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'collateral' AS column_name, count(*) FILTER (WHERE "collateral" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'currency' AS column_name, count(*) FILTER (WHERE "currency" IS NULL OR "currency" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'disbursed_on' AS column_name, count(*) FILTER (WHERE "disbursed_on" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'disbursed_amount' AS column_name, count(*) FILTER (WHERE "disbursed_amount" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'matures_on' AS column_name, count(*) FILTER (WHERE "matures_on" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'repayment_frequency' AS column_name, count(*) FILTER (WHERE "repayment_frequency" IS NULL OR "repayment_frequency" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'arrears_days' AS column_name, count(*) FILTER (WHERE "arrears_days" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'max_arrears_days' AS column_name, count(*) FILTER (WHERE "max_arrears_days" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'principal' AS column_name, count(*) FILTER (WHERE "principal" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'nominal_rate' AS column_name, count(*) FILTER (WHERE "nominal_rate" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'rate_type' AS column_name, count(*) FILTER (WHERE "rate_type" IS NULL OR "rate_type" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'rate_spread' AS column_name, count(*) FILTER (WHERE "rate_spread" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'effective_rate' AS column_name, count(*) FILTER (WHERE "effective_rate" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'accrued_interest' AS column_name, count(*) FILTER (WHERE "accrued_interest" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'accrued_penalty' AS column_name, count(*) FILTER (WHERE "accrued_penalty" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'unamortized_fees' AS column_name, count(*) FILTER (WHERE "unamortized_fees" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'overdue_principal' AS column_name, count(*) FILTER (WHERE "overdue_principal" IS NULL OR "overdue_principal" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'overdue_interest' AS column_name, count(*) FILTER (WHERE "overdue_interest" IS NULL OR "overdue_interest" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'restructured' AS column_name, count(*) FILTER (WHERE "restructured" IS NULL OR "restructured" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'refinanced' AS column_name, count(*) FILTER (WHERE "refinanced" IS NULL OR "refinanced" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'restructuring_count' AS column_name, count(*) FILTER (WHERE "restructuring_count" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'previous_loan_id' AS column_name, count(*) FILTER (WHERE "previous_loan_id" IS NULL OR "previous_loan_id" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'regulator_restructuring_class' AS column_name, count(*) FILTER (WHERE "regulator_restructuring_class" IS NULL OR "regulator_restructuring_class" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'internal_restructuring_class' AS column_name, count(*) FILTER (WHERE "internal_restructuring_class" IS NULL OR "internal_restructuring_class" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'in_moratorium' AS column_name, count(*) FILTER (WHERE "in_moratorium" IS NULL OR "in_moratorium" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'moratorium_ends_on' AS column_name, count(*) FILTER (WHERE "moratorium_ends_on" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'in_grace' AS column_name, count(*) FILTER (WHERE "in_grace" IS NULL OR "in_grace" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'grace_ends_on' AS column_name, count(*) FILTER (WHERE "grace_ends_on" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'internal_class' AS column_name, count(*) FILTER (WHERE "internal_class" IS NULL OR "internal_class" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'regulator_class' AS column_name, count(*) FILTER (WHERE "regulator_class" IS NULL OR "regulator_class" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'related_party' AS column_name, count(*) FILTER (WHERE "related_party" IS NULL OR "related_party" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'regulator_llp_principal' AS column_name, count(*) FILTER (WHERE "regulator_llp_principal" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'regulator_llp_interest' AS column_name, count(*) FILTER (WHERE "regulator_llp_interest" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'regulator_llp_penalty' AS column_name, count(*) FILTER (WHERE "regulator_llp_penalty" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'ifrs_llp_principal' AS column_name, count(*) FILTER (WHERE "ifrs_llp_principal" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'ifrs_llp_interest' AS column_name, count(*) FILTER (WHERE "ifrs_llp_interest" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'ifrs_llp_penalty' AS column_name, count(*) FILTER (WHERE "ifrs_llp_penalty" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'source_file' AS column_name, count(*) FILTER (WHERE "source_file" IS NULL OR "source_file" = 'NULL') AS nulls, count(*) AS rows FROM loan_snapshots
UNION ALL
SELECT 'source_row' AS column_name, count(*) FILTER (WHERE "source_row" IS NULL) AS nulls, count(*) AS rows FROM loan_snapshots
