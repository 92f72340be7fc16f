"""Restartable and idempotent writes: the monthly load into the panel table,
the streaming ingest, and the resumed migration build."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from rollrate.plans import build, reports
from rollrate.plans.book import Book
from rollrate.sinks import storage
from tests.compare import normalize


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_resumed_build_equals_uninterrupted(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    book = Book.read(spark, sf0001)
    build.MigrationBuild(book, work).stage_one()  # the build stops after stage one
    resumed = reports.resume_migration_build(spark, sf0001, work)
    fresh = reports.build_migration_table(spark, sf0001)
    assert resumed.dtypes == fresh.dtypes
    assert _rows(resumed) == _rows(fresh)
    assert len(storage.committed_versions(spark, work, build.STAGE_ONE)) == 1
