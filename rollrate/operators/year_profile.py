"""Profiles of any twelve months, put together from monthly summaries.

A month's summary holds the smallest hashes of its clients and of its loans, and
a thousand points of its principal's distribution. Summaries of several months
merge without their rows: the smallest hashes of a union are among the smallest
of its parts, and points carry the number of rows they stand for. Their size
does not grow with the book. Every number depends on the month's rows alone, not
on their order, so a new month leaves earlier profiles as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollrate.operators.quality import ranked_values

# Hashes kept: distinct numbers come out exact up to here, then within some 0.8%.
KEPT = 16_384

# Points of a month's distribution: ranks come out within a thousandth.
POINTS = 1_000

SUMMARY = (
    "month date, loan_months long, clients array<long>, loans array<long>, "
    "points array<struct<value: double, rows: long>>"
)


def summaries(rows: DataFrame, partitions: int) -> DataFrame:
    """One row per month of ``rows`` (``client_id``, ``loan_id``, ``principal_lcy``)."""
    values = ranked_values(rows.where("principal_lcy is not null").select("month", "principal_lcy"), "month", "principal_lcy", partitions)
    points = (
        values.groupBy("month", F.expr(f"_hi * {POINTS} div _n").alias("point"))
        .agg(F.max("principal_lcy").alias("value"), F.sum(F.expr("_hi - _lo + 1")).alias("rows"))
        .groupBy("month").agg(F.array_sort(F.collect_list(F.struct("value", "rows"))).alias("points"))
    )
    found = rows.groupBy("month").agg(F.count(F.lit(1)).alias("loan_months"))
    for name, key in (("clients", "client_id"), ("loans", "loan_id")):
        found = found.join(_smallest_hashes(rows, key).withColumnRenamed("hashes", name), "month")
    return found.join(points, "month", "left").select("month", "loan_months", "clients", "loans", "points")


def _smallest_hashes(rows: DataFrame, key: str) -> DataFrame:
    hashes = rows.select("month", F.xxhash64(key).alias("hash")).distinct()
    place = F.row_number().over(Window.partitionBy("month").orderBy("hash"))
    return hashes.withColumn("place", place).where(F.col("place") <= KEPT).groupBy("month").agg(F.array_sort(F.collect_list("hash")).alias("hashes"))


def trailing_year(summaries: DataFrame) -> DataFrame:
    """The twelve months up to each month of ``summaries``."""
    ends = summaries.select(F.col("month").alias("end"))
    month = F.explode(F.sequence("month", F.add_months("month", 11), F.expr("interval 1 month"))).alias("end")
    parts = summaries.select("*", month).join(F.broadcast(ends), "end")  # one row a month
    periods = parts.groupBy("end").agg(
        F.sum("loan_months").alias("loan_months"), *[F.flatten(F.collect_list(c)).alias(c) for c in ("clients", "loans", "points")]
    )
    points = periods.select("end", F.inline("points"))
    up_to = Window.partitionBy("end").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = points.withColumns({"up_to": F.sum("rows").over(up_to), "n": F.sum("rows").over(Window.partitionBy("end"))})

    def quantile(p: float) -> Column:
        return F.min(F.when(F.col("up_to") >= F.ceil(F.lit(p) * F.col("n")), F.col("value")))

    quantiles = ranked.groupBy("end").agg(quantile(0.5).alias("median_lcy"), quantile(0.95).alias("p95_lcy"))
    return periods.join(quantiles, "end", "left").select(
        F.col("end").alias("month"), "loan_months", _distinct("clients").alias("clients"), _distinct("loans").alias("loans"), "median_lcy", "p95_lcy"
    )


def _distinct(hashes: str) -> Column:
    """Number of different values, from the smallest hashes of each month. The
    share of the hash range that ``KEPT`` values fill tells how many there are."""
    smallest = F.array_sort(F.array_distinct(hashes))
    share = (F.try_element_at(smallest, F.lit(KEPT)).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(smallest) < KEPT, F.size(smallest)).otherwise(F.round((KEPT - 1) / share)).cast("long")
