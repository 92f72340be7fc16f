"""Keeping helper columns apart from the caller's columns.

An operator packs the caller's row into one struct column, works beside it
under its own names, and unpacks it at the end, so no name can clash. An output
column replaces a caller's column of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def packed(df: DataFrame, **extra: Column) -> DataFrame:
    """One struct ``row`` of all columns, beside the expressions ``extra``."""
    return df.select(F.struct(*[F.col(quoted(c)) for c in df.columns]).alias(ROW), *[e.alias(n) for n, e in extra.items()])


def unpacked(df: DataFrame, *outputs: str) -> DataFrame:
    """The packed columns followed by ``outputs``."""
    kept = [c for c in df.schema[ROW].dataType.names if c.lower() not in {o.lower() for o in outputs}]
    return df.select(*[F.col(f"{ROW}.{quoted(c)}").alias(c) for c in kept], *outputs)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
