"""Intermediate tables in the shared checkpoint folder.

A staged table is written once as Parquet and read back: its plan is computed
once, a lost executor only re-reads files, later readers scan only the columns
they need, and Spark knows its true size when it plans joins with it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollrate.session import ensure_checkpoint_dir

# Largest list of 8-byte ids that is sent to every executor (some 40 MB).
BROADCAST_ROWS = 2_000_000


def new_path(spark, name: str) -> str:
    """A path of its own below the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_by_loan(df: DataFrame, name: str, buckets: int, path: str | None = None) -> DataFrame:
    """Like :func:`stage`, with the rows of a loan in one of ``buckets``, sorted
    by loan and month. Joins and windows by loan over such tables neither move nor
    sort rows. ``df`` should already be partitioned that way, so that each bucket
    gets one file. ``path``: a new folder for it outside the checkpoint folder."""
    staged = new_path(df.sparkSession, name.replace("-", "_"))
    table = staged.rsplit("/", 1)[1].replace("-", "_")
    written = df.write.bucketBy(buckets, "loan_id").sortBy("loan_id", "month").option("compression", "zstd")
    written.option("path", path or staged).saveAsTable(table)
    return df.sparkSession.table(table)


def small_side(staged: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a staged table of a few narrow columns for broadcast when it has
    at most ``max_rows`` rows; a longer one is joined by a shuffle. Counting a
    staged table reads only file footers."""
    return F.broadcast(staged) if staged.count() <= max_rows else staged
