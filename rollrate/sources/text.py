"""Ingest of portfolio sheets delivered as raw text.

Every cell is text: the word ``NULL`` marks a missing cell, dates are
spreadsheet serial day numbers (sometimes with ``.0``), numbers are plain
text that may be malformed (``n/a``, ``12.34,000``). Parsing is a projection
of built-in expressions, so it runs inside whole-stage code generation;
rows that cannot be keyed are quarantined with a reason instead of failing
the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType

from rollrate.functions.dates import month_start, serial_to_date
from rollrate.operators.panel import FLAG_COLUMNS, latest_position, yes_flag
from rollrate.sources.layout import PORTFOLIO_LAYOUT, PROVENANCE

MISSING = "NULL"

# Typed columns of an ingested sheet, in order.
INGEST_COLUMNS = [
    "month", "loan_id", "client_id", "currency", "disbursed_on", "disbursed_amount", "matures_on",
    "arrears_days", "principal", "nominal_rate", "accrued_interest", "collateral", "restructured",
    "refinanced", "in_moratorium", "in_grace", "source_row",
]

# Rejection reasons, in the order they are tested.
REASONS = [("missing_loan_id", "loan_id"), ("missing_client_id", "client_id"), ("missing_report_date", "report_date")]


def cell(c: str) -> Column:
    """The cell's text, NULL when missing."""
    return F.nullif(F.col(c), F.lit(MISSING))


def number(c: Column) -> Column:
    """A decimal number; other text that a cast would take, such as ``NaN`` or
    ``12d``, gives NULL."""
    return F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), c).try_cast("double")


def parse_cell(name: str, data_type) -> Column:
    """Typed value of one text cell; text that does not parse gives NULL."""
    v = cell(name)
    if isinstance(data_type, DateType):
        return serial_to_date(F.floor(number(v)).try_cast("int"))
    if isinstance(data_type, IntegerType):
        return F.floor(number(v)).try_cast("int")
    if isinstance(data_type, DoubleType):
        return number(v)
    return v


def conform(text: DataFrame) -> DataFrame:
    """Names the sheet's columns by position: the 54 layout columns, then
    file and row. Missing trailing columns are added as NULL."""
    names = [f.name for f in PORTFOLIO_LAYOUT.fields]
    present = text.columns
    body = [F.col(present[i]).cast("string").alias(n) if i < len(present) - 2 else F.lit(None).cast("string").alias(n)
            for i, n in enumerate(names)]
    return text.select(*body, F.col(present[-2]).cast("string").alias("source_file"),
                       F.col(present[-1]).cast("long").alias("source_row"))


def parse(text: DataFrame) -> DataFrame:
    """All layout columns typed (flags stay text), plus month and provenance."""
    conformed = conform(text)
    typed = conformed.select(
        *[parse_cell(f.name, f.dataType).alias(f.name) for f in PORTFOLIO_LAYOUT.fields],
        *PROVENANCE,
    )
    return typed.withColumn("month", month_start(F.col("report_date")))


def rejection_reason() -> Column:
    out = F.lit(None).cast("string")
    for reason, c in reversed(REASONS):
        out = F.when(F.col(c).isNull(), F.lit(reason)).otherwise(out)
    return out


@dataclass
class Ingested:
    rows: DataFrame  # typed rows, one per loan and month
    rejected: DataFrame  # rows that cannot be keyed, with the reason


def split(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyable rows and rejected rows (with the first reason that applies)."""
    r = parsed.withColumn("reason", rejection_reason())
    rejected = r.where(F.col("reason").isNotNull()).select("source_file", "source_row", "loan_id", "reason")
    return r.where(F.col("reason").isNull()).drop("reason"), rejected


def typed_rows(keyed: DataFrame) -> DataFrame:
    """One row per loan and month (greatest file, then row; copies of one row
    merged), flags as booleans, client name dropped."""
    one = latest_position(keyed.drop("client_name"), ["loan_id", "month"], PROVENANCE)
    return one.withColumns({c: yes_flag(F.col(c)) for c in FLAG_COLUMNS})


def ingest(text: DataFrame) -> Ingested:
    keyed, rejected = split(parse(text))
    return Ingested(rows=typed_rows(keyed.repartition("loan_id")), rejected=rejected)


def parse_failures(text: DataFrame) -> DataFrame:
    """Per typed column: cells that were present but did not parse."""
    conformed = conform(text)
    checks = [
        F.count_if(cell(f.name).isNotNull() & parse_cell(f.name, f.dataType).isNull()).alias(f.name)
        for f in PORTFOLIO_LAYOUT.fields
        if not isinstance(f.dataType, type(PORTFOLIO_LAYOUT["loan_id"].dataType))
    ]
    counts = conformed.agg(*checks)
    names = counts.columns
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("failures")) for n in names])).alias("x")
    ).select("x.column_name", "x.failures")
