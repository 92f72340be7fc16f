"""Size-checked broadcast and scalar lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Larger inputs are returned unmarked, so the join falls back to a shuffle
    join (which adaptive execution may still turn into a broadcast at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def scalar(df: DataFrame, expr) -> object:
    """One aggregate value of ``df`` (e.g. the latest month), fetched once."""
    row = df.agg(expr.alias("v")).first()
    return None if row is None else row["v"]


def scalars(df: DataFrame, *exprs) -> tuple:
    """Several aggregate values of ``df`` from one job."""
    row = df.agg(*[e.alias(f"v{i}") for i, e in enumerate(exprs)]).first()
    return tuple(None if row is None else row[f"v{i}"] for i in range(len(exprs)))
