"""Inputs are read whole, however they are stored or typed."""

import os

import pytest
from pyspark.sql import functions as F

from rollrate.config import DEFAULT
from rollrate.operators.currency import LocalCurrencyError, resolve_local_currency
from rollrate.plans import reports
from rollrate.sources.tables import FX_QUOTES, SNAPSHOTS, WRITEOFFS
from rollrate.sources.text import number


def test_only_decimal_text_is_a_number(spark):
    cells = ["12", " 12.5 ", "-.5", "1e3", "NaN", "12d", "Infinity", "n/a", "12.34,000", None]
    found = spark.createDataFrame([(c,) for c in cells], "c string").select(number(F.col("c")))
    assert [r[0] for r in found.collect()] == [12.0, 12.5, -0.5, 1000.0, None, None, None, None, None, None]


def test_error_names_every_unquoted_currency(spark):
    names = [f"C{k:02d}" for k in range(70)]
    loans = spark.createDataFrame([(n,) for n in names], "currency string")
    with pytest.raises(LocalCurrencyError, match=", ".join(names)):
        resolve_local_currency(loans, loans.limit(0), DEFAULT)


def test_changed_inputs_give_a_new_build(spark, sf0001, tmp_path):
    for name in (SNAPSHOTS, WRITEOFFS, FX_QUOTES):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(f"{tmp_path}/{name}.parquet")
    book, _ = reports.migration(spark, str(tmp_path))
    assert reports.migration(spark, str(tmp_path))[0] is book
    spark.read.parquet(os.path.join(sf0001, f"{SNAPSHOTS}.parquet")).limit(5).write.mode("append").parquet(f"{tmp_path}/{SNAPSHOTS}.parquet")
    assert reports.migration(spark, str(tmp_path))[0] is not book
