"""The fixed positional layout of the monthly portfolio sheet.

Sheets arrive as text; columns are named by position, never by header or
inference, and then cast to these types.
"""

from __future__ import annotations

from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

S, D, N, I = StringType(), DateType(), DoubleType(), IntegerType()

# The 54 portfolio columns in sheet order, with their types.
PORTFOLIO_LAYOUT = StructType([
    StructField("report_date", D), StructField("loan_id", S), StructField("client_id", S),
    StructField("client_name", S), StructField("client_type", S), StructField("branch", S),
    StructField("product", S), StructField("pledged", S), StructField("sector", S),
    StructField("sub_sector", S), StructField("region", S), StructField("purpose", S),
    StructField("initial_officer", S), StructField("current_officer", S), StructField("group_loan", S),
    StructField("group_id", S), StructField("sub_group_id", S), StructField("collateral", N),
    StructField("currency", S), StructField("disbursed_on", D), StructField("disbursed_amount", N),
    StructField("matures_on", D), StructField("repayment_frequency", S), StructField("arrears_days", I),
    StructField("max_arrears_days", I), StructField("principal", N), StructField("nominal_rate", N),
    StructField("rate_type", S), StructField("rate_spread", N), StructField("effective_rate", N),
    StructField("accrued_interest", N), StructField("accrued_penalty", N), StructField("unamortized_fees", N),
    StructField("overdue_principal", S), StructField("overdue_interest", S), StructField("restructured", S),
    StructField("refinanced", S), StructField("restructuring_count", I), StructField("previous_loan_id", S),
    StructField("regulator_restructuring_class", S), StructField("internal_restructuring_class", S),
    StructField("in_moratorium", S), StructField("moratorium_ends_on", D), StructField("in_grace", S),
    StructField("grace_ends_on", D), StructField("internal_class", S), StructField("regulator_class", S),
    StructField("related_party", S), StructField("regulator_llp_principal", N),
    StructField("regulator_llp_interest", N), StructField("regulator_llp_penalty", N),
    StructField("ifrs_llp_principal", N), StructField("ifrs_llp_interest", N), StructField("ifrs_llp_penalty", N),
])

# Where each row was read: file name and row number in the file.
PROVENANCE = ["source_file", "source_row"]

# Sheet text with the layout's columns all as strings, plus provenance.
TEXT_SCHEMA = StructType(
    [StructField(f.name, S) for f in PORTFOLIO_LAYOUT.fields]
    + [StructField("source_file", S), StructField("source_row", LongType())]
)
