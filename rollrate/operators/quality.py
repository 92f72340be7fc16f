"""Checks and monitoring reports over the inputs and the panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollrate.functions import domains as D
from rollrate.functions.dates import month_start
from rollrate.functions.materialize import materialize


def rows_per_month(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts per report month of each named input table, repeats included."""
    out = None
    for name, df in tables.items():
        part = (
            df.groupBy(month_start(F.col("report_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "month", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def residual_balances(panel: DataFrame) -> DataFrame:
    """Per month, loan-months without principal but with interest or penalty owed."""
    owed = F.col("principal") + F.col("accrued_interest") + F.col("accrued_penalty")
    return (
        panel.where((F.col("principal") <= 0) & (owed > 0))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def dimension_values(panel: DataFrame) -> DataFrame:
    """Distinct report months (as month-end text) and distinct loan currencies."""
    months = panel.select(
        F.lit("month").alias("dimension"), F.date_format(F.last_day("month"), "yyyy-MM-dd").alias("value")
    ).distinct()
    ccy = (
        panel.where(F.col("currency").isNotNull())
        .select(F.lit("currency").alias("dimension"), F.col("currency").alias("value"))
        .distinct()
    )
    return months.unionByName(ccy)


def ranked_values(long: DataFrame, key: str, value: str, partitions: int) -> DataFrame:
    """The distinct values of each ``key`` with their first and last rank
    (``_lo``, ``_hi``) among its ``_n`` rows.

    Distributed without gathering a column in one task: equal values are
    counted first (map-side), the distinct values are range-partitioned, each
    partition ranks its own values, and the small table of per-partition
    totals gives every partition its rank offset.
    """
    counts = long.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(partitions, key, value).withColumn("_pid", F.spark_partition_id())
    within = Window.partitionBy("_pid", key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Written once, so every later read sees the same partition ids.
    local = materialize(ranged.withColumn("_cum", F.sum("_c").over(within)))
    totals = local.groupBy("_pid", key).agg(F.sum("_c").alias("_pt"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumns(
        {"_off": F.coalesce(F.sum("_pt").over(before), F.lit(0)), "_n": F.sum("_pt").over(Window.partitionBy(key))}
    )
    return local.join(offsets, ["_pid", key]).select(
        key, value, "_n", (F.col("_off") + F.col("_cum")).alias("_hi"), (F.col("_off") + F.col("_cum") - F.col("_c") + 1).alias("_lo")
    )


def exact_quantiles(long: DataFrame, key: str, value: str, probs: Sequence[float], partitions: int) -> DataFrame:
    """Exact quantiles per ``key``, with the value at rank ``1 + p(n - 1)`` of
    the sorted values interpolated linearly between neighbours. Output:
    ``key``, ``p``, ``value``."""
    ranked = ranked_values(long, key, value, partitions)
    pos = F.lit(1.0) + F.col("p") * (F.col("_n") - 1)
    targets = (
        long.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        .select(key, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
        .withColumns({"_r1": F.floor(pos).cast("long"), "_r2": F.ceil(pos).cast("long"), "_frac": pos - F.floor(pos)})
    )
    hit = ranked.join(F.broadcast(targets.drop("_n")), key).where(
        ((F.col("_r1") >= F.col("_lo")) & (F.col("_r1") <= F.col("_hi")))
        | ((F.col("_r2") >= F.col("_lo")) & (F.col("_r2") <= F.col("_hi")))
    )
    def in_range(r: str):
        return (F.col(r) >= F.col("_lo")) & (F.col(r) <= F.col("_hi"))

    picked = hit.groupBy(key, "p", "_frac").agg(
        F.max(F.when(in_range("_r1"), F.col(value))).alias("_v1"),
        F.max(F.when(in_range("_r2"), F.col(value))).alias("_v2"),
    )
    return picked.select(key, "p", (F.col("_v1") + F.col("_frac") * (F.col("_v2") - F.col("_v1"))).alias("value"))


def profile(panel: DataFrame, columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Minimum, quartiles (linear interpolation between order statistics),
    mean, maximum and count of non-null values per numeric column."""
    long = panel.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("x")
    ).select("x.column_name", "x.v").where(F.col("v").isNotNull())
    parts = partitions or int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    q = exact_quantiles(long, "column_name", "v", [0.25, 0.5, 0.75], parts)
    quartiles = q.groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
    quartiles = quartiles.toDF("column_name", "q1", "median", "q3")
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean"),
    )
    return stats.join(quartiles, "column_name").select("column_name", "n", "min", "q1", "median", "q3", "max", "mean")


def approx_quantiles(df: DataFrame, value: str, by: Sequence[str], probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy of the count) and the exact count."""
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(value, list(probs), accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return agg.select(*by, "n", F.explode(pairs).alias("z")).select(
        *by, F.col("z.p").alias("p"), F.col("z.value").cast("double").alias("value"), "n"
    )


def writeoff_reconciliation(wo_dates: DataFrame, states: DataFrame) -> DataFrame:
    """Per month: loans recorded as written off, loans entering bucket 18, and
    recorded loans without any panel row."""
    in_panel = states.select("loan_id").distinct().withColumn("_present", F.lit(True))
    recorded = (
        wo_dates.where(F.col("written_off_on").isNotNull())
        .join(in_panel, "loan_id", "left")
        .groupBy(month_start(F.col("written_off_on")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("recorded"),
            F.count_if(F.col("_present").isNull()).alias("unmatched"),
        )
    )
    entered = (
        states.where((F.col("bucket") == D.WRITTEN_OFF) & (F.col("month") == F.col("first_writeoff_month")))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("entered"))
    )
    return recorded.join(entered, "month", "full").select(
        "month",
        F.coalesce("recorded", F.lit(0)).cast("bigint").alias("recorded"),
        F.coalesce("entered", F.lit(0)).cast("bigint").alias("entered"),
        F.coalesce("unmatched", F.lit(0)).cast("bigint").alias("unmatched"),
    )
