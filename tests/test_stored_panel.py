"""Stored panels lie in buckets by loan, so that rules by loan move no rows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from rollrate.functions.windows import by_loan
from rollrate.operators import restructuring as H
from rollrate.plans import build, jobs
from rollrate.sources.tables import FX_QUOTES, SNAPSHOTS, WRITEOFFS, table_path
from tests.builders import book, snapshot


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_by_loan_move_no_rows_of_a_stored_panel(spark):
    rows = [snapshot(f"L{k}", f"C{k % 3}", 2020, m, principal=100.0 - m) for k in range(9) for m in (1, 2, 3)]
    stored = book(spark, rows).with_stored_panel()
    counted = stored.panel.groupBy("loan_id").count()
    assert "Exchange" not in _plan(counted)
    assert "Exchange" not in _plan(stored.hist.groupBy("loan_id").count())
    assert {r["loan_id"]: r["count"] for r in counted.collect()} == {f"L{k}": 3 for k in range(9)}


def test_windows_over_a_stored_panel_sort_no_rows(spark):
    rows = [snapshot(f"L{k}", "C1", 2020, m, principal=100.0 - m) for k in range(9) for m in (3, 1, 2)]
    stored = book(spark, rows).with_stored_panel()
    before = stored.panel.select("loan_id", "month", F.lag("principal").over(by_loan()).alias("before"))
    assert "Sort" not in _plan(before)
    assert {(r["month"].month, r["before"]) for r in before.collect()} == {(1, None), (2, 99.0), (3, 98.0)}


def test_a_stored_panel_holds_what_rules_read_and_the_whole_panel_the_rest(spark):
    # Two loan-months are made up to be reported twice: a later file row and a copy with other cells filled.
    rows = [
        snapshot("L1", "C1", 2020, 1, principal=10.0, source_row=1),
        snapshot("L1", "C1", 2020, 1, principal=20.0, source_row=2),
        snapshot("L2", "C1", 2020, 1, principal=None, purpose="seeds", source_row=3),
        snapshot("L2", "C1", 2020, 1, principal=30.0, purpose=None, source_row=3),
        snapshot("L3", "C2", 2020, 1, principal=40.0, purpose="tools", source_row=4),
    ]
    given = book(spark, rows)
    stored = given.with_stored_panel()
    assert "purpose" not in stored.panel.columns
    columns = given.panel.columns
    assert sorted(stored.whole_panel.select(*columns).collect(), key=str) == sorted(given.panel.collect(), key=str)
    kept = [c for c in columns if c in stored.panel.columns]
    assert sorted(stored.panel.select(*kept).collect(), key=str) == sorted(given.panel.select(*kept).collect(), key=str)


def _replaced(spark):
    """Client C1 replaces L1 by a loan reported refinanced; C2 takes no new loan."""
    rows = [snapshot(loan, client, 2020, m) for loan, client in (("L1", "C1"), ("L2", "C2")) for m in (1, 2, 3)]
    return book(spark, [*rows, snapshot("L3", "C1", 2020, 3, disbursed_on=dt.date(2020, 3, 5), refinanced="Yes")]).with_stored_panel()


def test_old_loans_stay_in_place_when_their_successors_are_looked_up(spark):
    found = H.replaced_loans(_replaced(spark).hist)
    assert "Exchange hashpartitioning" not in _plan(found)
    assert [(r["loan_id"], r["month"], r["successor_id"]) for r in found.collect()] == [("L1", dt.date(2020, 3, 1), "L3")]


def test_old_loans_are_summed_up_only_beside_new_ones(spark):
    hist = _replaced(spark).hist
    assert [(r["client_id"], r["month"], r["n_old"]) for r in H.old_summary(hist).collect()] == [("C1", dt.date(2020, 3, 1), 1)]
    for most in (0, 10):
        kept = H.beside_new_loans(H.old_loan_rows(hist), hist, max_rows=most)
        assert [(r["client_id"], r["month"], r["loan_id"]) for r in kept.collect()] == [("C1", dt.date(2020, 3, 1), "L1")]


def test_status_rules_clean_the_raw_rows_once(spark, tmp_path):
    given = book(spark, [snapshot("L1", "C1", 2020, m, principal=10.0 * m, arrears_days=40) for m in (1, 2)]).inputs
    for name, rows in ((SNAPSHOTS, given.snapshots), (WRITEOFFS, given.writeoffs), (FX_QUOTES, given.fx)):
        rows.write.parquet(table_path(str(tmp_path), name))
    found = jobs.restructuring_event_totals(spark, str(tmp_path))
    assert not [file for file in found.inputFiles() if SNAPSHOTS in file]
    assert [(r["month"].month, r["worst_reason"], r["events_to_date"]) for r in found.sort("month").collect()] == [(1, None, 0), (2, 8, 0)]


def test_a_committed_stage_one_is_read_bucket_by_bucket(spark):
    made = build.MigrationBuild(_replaced(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert "Exchange" not in _plan(made.stage_one().groupBy("loan_id").count())
