"""Cleaning of the raw portfolio rows into the monthly loan panel.

The panel has one row per loan and month. Raw rows come from monthly files
that may repeat a row or restate a loan-month; the latest file (then the
latest row in it) wins. The panel is hash-partitioned by loan once, so every
later per-loan window reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollrate.config import Config
from rollrate.functions.dates import month_start
from rollrate.functions.stage import small_side, stage

FLAG_COLUMNS = ["restructured", "refinanced", "in_moratorium", "in_grace"]
ZERO_FILLED = ["principal", "accrued_interest", "accrued_penalty", "collateral"]

# Columns of the published cleaned panel, in order.
PANEL_COLUMNS = [
    "month", "loan_id", "client_id", "client_type", "branch", "product", "sector", "currency",
    "disbursed_on", "disbursed_amount", "matures_on", "arrears_days", "principal", "nominal_rate",
    "rate_type", "accrued_interest", "accrued_penalty", "collateral", "restructured", "refinanced",
    "in_moratorium", "in_grace", "regulator_class", "source_file", "source_row",
]


def yes_flag(c: Column) -> Column:
    """Reported flag: true only for the texts Yes and YES."""
    return F.coalesce(c.isin("Yes", "YES"), F.lit(False))


def client_type_word(c: Column) -> Column:
    """First word of the client type, ignoring leading spaces; case kept."""
    return F.substring_index(F.ltrim(c), " ", 1)


@dataclass
class CleanResult:
    panel: DataFrame  # one row per loan and month
    rejected: DataFrame  # raw rows that cannot be keyed, with a reason


def keyed_rows(raw: DataFrame) -> DataFrame:
    return raw.withColumn("month", month_start(F.col("report_date")))


def with_key_hash(keyed: DataFrame) -> DataFrame:
    return keyed.withColumn("_key", F.xxhash64("loan_id", "month"))


def repeated_keys(hashed: DataFrame) -> DataFrame:
    """Hashes of the loan-months that occur more than once, as a staged table."""
    repeated = hashed.groupBy("_key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("_key")
    return stage(repeated, "repeated-keys")


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Loan-months with more than one raw row: rows, distinct rows, distinct
    files. Repeated keys are found from hashes of the keys; only rows with such a
    hash then move in full, and counting them drops keys that merely share one."""
    keys = ["loan_id", "month"]
    keyed = with_key_hash(keyed_rows(raw).where(F.col("loan_id").isNotNull() & F.col("month").isNotNull()))
    return (
        keyed.join(small_side(repeated_keys(keyed)), "_key", "left_semi")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*raw.columns)).alias("distinct_rows"),
            F.count_distinct("source_file").alias("files"),
        )
        .where("rows > 1")
    )


def latest_position(df: DataFrame, keys: list[str], position: list[str]) -> DataFrame:
    """One row per ``keys``: the row at the greatest ``position`` (e.g. file,
    then row in the file). Several rows at that position (a file row read
    twice, possibly with cells missing in one copy) are merged: each column
    takes its largest non-null value among them. The result does not depend
    on the order in which rows arrive.

    A partition-only window finds the top position and one aggregation by the
    keys merges; both reuse one sort of each partition, and with the input
    already hash-partitioned by the first key Spark adds no shuffle."""
    pos = F.struct(*[F.col(c) for c in position])
    others = [c for c in df.columns if c not in keys and c not in position]
    top = df.withColumn("_top", F.max(pos).over(Window.partitionBy(*keys))).where(pos == F.col("_top"))
    merged = top.groupBy(*keys).agg(F.first("_top").alias("_top"), *[F.max(c).alias(c) for c in others])
    return merged.select(*keys, *others, *[F.col(f"_top.{c}").alias(c) for c in position])


def usable_rows(raw: DataFrame) -> DataFrame:
    return keyed_rows(raw).where(F.col("client_id").isNotNull()).drop("client_name")


def merge_repeated(raw: DataFrame, repeated: DataFrame, config: Config) -> DataFrame:
    """The panel of :func:`clean_portfolio`, in no partitioning of its own. Only
    raw rows whose loan-month is among the ``repeated`` keys are sorted and
    merged; all others pass as they are."""
    rows = with_key_hash(usable_rows(raw))
    known = small_side(repeated)
    several = rows.join(known, "_key", "left_semi").drop("_key")
    merged = latest_position(several, ["loan_id", "month"], ["source_file", "source_row"])
    panel = rows.join(known, "_key", "left_anti").select(*merged.columns).unionByName(merged)
    return with_defaults(with_flags(panel), config)


def with_flags(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: yes_flag(F.col(c)) for c in FLAG_COLUMNS if c in rows.columns})


def clean_portfolio(raw: DataFrame, config: Config) -> CleanResult:
    keyed = keyed_rows(raw)
    rejected = (
        keyed.where(F.col("client_id").isNull())
        .select("source_file", "source_row", "loan_id", "month", "principal", F.lit("missing_client_id").alias("reason"))
    )
    # One shuffle by loan: the merge below and all later per-loan windows
    # and loan-keyed joins reuse this partitioning.
    panel = latest_position(usable_rows(raw).repartition("loan_id"), ["loan_id", "month"], ["source_file", "source_row"])
    return CleanResult(panel=with_defaults(with_flags(panel), config), rejected=rejected)


def with_defaults(rows: DataFrame, config: Config) -> DataFrame:
    """The panel's rules for client types and missing rate types and amounts."""
    fixed = config.fixed_rate_types[0] if config.fixed_rate_types else None
    return rows.withColumns(
        {
            "client_type": client_type_word(F.col("client_type")),
            "rate_type": F.coalesce(F.col("rate_type"), F.lit(fixed)),
            **{c: F.coalesce(F.col(c), F.lit(0.0)) for c in ZERO_FILLED},
        }
    )


def published_panel(panel: DataFrame) -> DataFrame:
    return panel.select(*PANEL_COLUMNS)


def null_counts(raw: DataFrame) -> DataFrame:
    """Missing values per column; for text columns the word NULL also counts."""
    exprs = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if f.dataType.simpleString() == "string":
            missing = missing | (c == "NULL")
        exprs.append(F.count_if(missing).alias(f.name))
    counts = raw.agg(F.count(F.lit(1)).alias("__rows"), *exprs)
    names = [f.name for f in raw.schema.fields]
    return counts.select(
        F.col("__rows").alias("rows"),
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("nulls")) for n in names])
        ).alias("c"),
    ).select("c.column_name", "c.nulls", "rows")
