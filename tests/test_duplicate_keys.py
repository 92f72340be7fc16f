"""Loan-months delivered more than once."""

from rollrate.operators.panel import duplicate_keys
from tests.builders import SNAPSHOT_SCHEMA, frame, snapshot


def test_only_rows_of_repeated_keys_move(spark):
    twice = snapshot("A", "C1", 2020, 1, source_row=7)
    restated = [snapshot("B", "C1", 2020, 1, source_row=8), snapshot("B", "C1", 2020, 1, source_row=3, principal=90.0, source_file="portfolio_2020_02.xlsx")]
    others = [snapshot("A", "C1", 2020, 2), snapshot("B", "C1", 2020, 3), snapshot(None, "C1", 2020, 1), snapshot(None, "C1", 2020, 1)]
    found = duplicate_keys(frame(spark, [twice, twice, *restated, *others], SNAPSHOT_SCHEMA))
    assert {(r["loan_id"], r["rows"], r["distinct_rows"], r["files"]) for r in found.collect()} == {("A", 2, 1, 1), ("B", 2, 2, 2)}
    # The list of repeated keys goes to the rows, not the rows to the list.
    assert "strategy=broadcast" in found._jdf.queryExecution().optimizedPlan().toString()
