"""Small hand-built inputs for scenario tests.

All loans, clients and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from rollrate.config import Config
from rollrate.plans.book import Book
from rollrate.sources.layout import PORTFOLIO_LAYOUT
from rollrate.sources.tables import Inputs

SNAPSHOT_SCHEMA = StructType(
    list(PORTFOLIO_LAYOUT.fields) + [StructField("source_file", StringType()), StructField("source_row", LongType())]
)
WRITEOFF_SCHEMA = StructType([
    StructField("report_date", DateType()), StructField("loan_id", StringType()),
    StructField("client_id", StringType()), StructField("written_off_on", DateType()),
    StructField("principal_at_writeoff", DoubleType()),
])
FX_SCHEMA = StructType([
    StructField("report_date", DateType()), StructField("currency", StringType()), StructField("fx_rate", DoubleType()),
])


def month_end(y: int, m: int) -> dt.date:
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def snapshot(loan: str, client: str, y: int, m: int, **kw) -> dict:
    row = {f.name: None for f in SNAPSHOT_SCHEMA.fields}
    row.update(
        report_date=month_end(y, m), loan_id=loan, client_id=client, client_type="Retail client",
        product="Consumer loan", currency="LCU", disbursed_on=dt.date(2019, 6, 10), disbursed_amount=1000.0,
        matures_on=dt.date(2022, 6, 10), arrears_days=0, principal=100.0, nominal_rate=0.12, rate_type="Fixed",
        restructured="No", refinanced="No", in_moratorium="No", in_grace="No", sector="Trade",
        source_file=f"portfolio_{y}_{m:02d}.xlsx",
    )
    row.update(kw)
    return row


def frame(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    rows = [dict(r, source_row=i) if "source_row" in schema.names and r.get("source_row") is None else r
            for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def fx_rows(months: list[tuple[int, int]], usd: float = 4.0) -> list[dict]:
    return [{"report_date": month_end(y, m), "currency": "USD", "fx_rate": usd} for y, m in months]


def book(spark: SparkSession, snaps: list[dict], writeoffs: list[dict] = (), fx: list[dict] = (),
         config: Config | None = None) -> Book:
    months = sorted({(r["report_date"].year, r["report_date"].month) for r in snaps})
    inputs = Inputs(
        snapshots=frame(spark, snaps, SNAPSHOT_SCHEMA),
        writeoffs=frame(spark, list(writeoffs), WRITEOFF_SCHEMA),
        fx=frame(spark, list(fx) or fx_rows(months), FX_SCHEMA),
    )
    return Book(spark, inputs, config or Config())
