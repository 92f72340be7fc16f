"""Joins that stay balanced when one key holds a large share of the rows.

Many rules attach a per-(client, month) summary, one row per key, to the
loan rows of that client and month. One client can hold a third of all rows,
so a plain join sends that client's rows of a month to one task. A salted
join spreads the rows of each *hot* key over ``salts`` buckets by a hash of a
high-cardinality column (the loan id) and copies that key's summary row once
per bucket; every other key keeps one bucket and one copy, so the summary
side is not multiplied.

A key is hot when it holds more than ``share`` of the rows. Fewer than
``1 / share`` keys can, so the hot-key list has a fixed bound whatever the
size of the data and is broadcast. The total it is measured against is a
scalar subquery of the same plan, so no value passes through the driver.
The salt is a pure function of the row, so a retried task computes the same
buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollrate.functions.stage import stage

SALT = "_salt"
HOT = "_hot"
ROWS = "_rows"

# Share of all rows above which a key is hot; at most 1023 keys qualify.
HOT_SHARE = 1 / 1024

# Longest summary of a few columns that every task gets a copy of (some 100 MB).
LOOKUP_ROWS = 500_000


def key_rows(big: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key (map-side partial counts, one row per key)."""
    return big.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS))


def hot_keys(counts: DataFrame, keys: Sequence[str], rows: str = ROWS, share: float = HOT_SHARE) -> DataFrame:
    """Keys of ``counts`` whose ``rows`` exceed ``share`` of the sum of
    ``rows``: fewer than ``1 / share`` of them, marked for broadcast."""
    total = counts.agg(F.sum(rows)).scalar()
    hot = counts.where(F.col(rows) > total * F.lit(share)).select(*keys, F.lit(True).alias(HOT))
    return F.broadcast(hot)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: int = 32,
    spread_by: str = "loan_id",
    counts: DataFrame | None = None,
    rows: str = ROWS,
    share: float = HOT_SHARE,
) -> DataFrame:
    """``big.join(small, keys, how)`` with the rows of hot keys of ``big``
    spread over ``salts`` buckets. ``how`` keeps ``big`` on the left (inner,
    left, left_semi or left_anti). ``counts`` (keys and a ``rows`` column
    counting ``big``'s rows per key) saves counting ``big`` again when the
    caller already has it."""
    if salts <= 1:
        return big.join(small, list(keys), how)
    if counts is None:
        counts, rows = key_rows(big, keys), ROWS
    hot = hot_keys(counts, keys, rows, share)
    b = big.join(hot, list(keys), "left").withColumn(
        SALT, F.when(F.col(HOT), F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop(HOT)
    copies = F.when(F.col(HOT), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    s = small.join(hot, list(keys), "left").withColumn(SALT, F.explode(copies)).drop(HOT)
    return b.join(s, [*keys, SALT], how).drop(SALT)


def lookup_join(
    big: DataFrame, small: DataFrame, keys: Sequence[str], salts: int = 32, max_rows: int = LOOKUP_ROWS
) -> DataFrame:
    """An inner :func:`salted_join` for a ``small`` that few keys have. It is
    stored first. With at most ``max_rows`` rows every task gets a copy, and
    ``big`` neither moves nor needs salts."""
    small = stage(small, "lookup")
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), list(keys))
    return salted_join(big, small, keys, salts=salts)


def two_smallest(rows: DataFrame, keys: Sequence[str], *columns: str, by: str = "loan_id") -> DataFrame:
    """Per key the two rows smallest in ``by``, as structs ``first`` and
    ``second`` of ``by`` and ``columns`` (``second`` is NULL without one). Spark
    drops all but two rows of a key in each partition before they move, so a hot
    key costs no more than others."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(by))
    found = rows.select(*keys, F.struct(by, *columns).alias("_row"), place.alias("_place")).where("_place <= 2")
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("_place") == k, F.col("_row"))).alias(name) for k, name in ((1, "first"), (2, "second"))])
