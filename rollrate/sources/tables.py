"""Readers for the four monthly-report tables.

A dataset folder holds one Parquet table per name; the location is always an
argument. Reads are lazy, so Catalyst prunes columns and pushes filters into
each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SNAPSHOTS = "loan_snapshots"
WRITEOFFS = "writeoff_records"
FX_QUOTES = "fx_quotes"
SNAPSHOT_TEXT = "snapshot_text"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


@dataclass
class Inputs:
    """The monthly-report tables of one dataset. ``cleaned``: ``snapshots``
    already is the panel, one typed row per loan and month. ``loan_buckets``:
    the number of buckets by loan in which it is stored, if any."""

    snapshots: DataFrame
    writeoffs: DataFrame
    fx: DataFrame
    text: DataFrame | None = None
    cleaned: bool = False
    loan_buckets: int | None = None

    @classmethod
    def read(cls, spark: SparkSession, base: str, with_text: bool = False) -> "Inputs":
        return cls(
            snapshots=read_table(spark, base, SNAPSHOTS),
            writeoffs=read_table(spark, base, WRITEOFFS),
            fx=read_table(spark, base, FX_QUOTES),
            text=read_table(spark, base, SNAPSHOT_TEXT) if with_text else None,
        )

    @classmethod
    def from_workbooks(cls, spark: SparkSession, folder: str, file_glob: str = "*.xlsx") -> "Inputs":
        """The three sheets of every monthly workbook in ``folder``, typed the
        same way as sheets delivered as raw text. Rows that cannot be keyed stay
        out; ``workbook.portfolio_rows`` has them."""
        from rollrate.sources import workbook

        return cls(
            snapshots=workbook.portfolio_rows(spark, folder, file_glob)[0],
            writeoffs=workbook.typed_writeoffs(workbook.scan_workbooks(spark, folder, workbook.WRITE_OFFS, file_glob)),
            fx=workbook.typed_fx(workbook.scan_workbooks(spark, folder, workbook.FX_RATES, file_glob)),
        )
