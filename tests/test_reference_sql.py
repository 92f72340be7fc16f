"""Every report with reference SQL returns the same rows as that SQL, on a
clean dataset and on the small dataset with nulls, repeats and duplicate keys."""

import os

import pytest

from rollrate.plans import catalog
from rollrate.plans.sql import names, reference_sql
from tests.compare import assert_same, duckdb_rows
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, name, dataset):
    folder = os.path.join(data_root(), dataset)
    df = catalog.REPORTS[name](spark, folder)
    want_cols, want = duckdb_rows(folder, reference_sql(name))
    assert_same(df.columns, [tuple(r) for r in df.collect()], want_cols, want)
