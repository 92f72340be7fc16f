"""What a loan takes over from its successor, on hand-worked loan-months."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollrate.functions import domains as D
from rollrate.operators import migration as M
from rollrate.plans import build

JAN, FEB, MAR = (dt.date(2020, m, 1) for m in (1, 2, 3))


def test_successor_state(spark):
    rows = [
        # loan, month, successor, reason, bucket, class, next reason, next bucket, next class
        ("old", JAN, "new", 1, 4, "B", None, 1, None),
        ("worse", JAN, "new", 1, 4, "B", 9, 5, "C"),
        ("lost", JAN, "nobody", 1, 4, "B", 3, 6, "C"),
        ("alone", JAN, None, 1, 4, "B", 2, 4, "B"),
        ("new", JAN, None, 14, 18, "F", 2, 2, "A"),
        ("new", FEB, None, 5, 3, None, None, None, None),
    ]
    schema = "loan_id string, month date, successor_id string, reason int, bucket int, regulator_class string, next_reason int, next_bucket int, next_regulator_class string"
    found = M.inherit_successor_state(spark.createDataFrame(rows, schema)).where(F.col("month") == F.lit(JAN))
    assert {r.loan_id: (r.next_reason, r.next_bucket, r.next_regulator_class) for r in found.collect()} == {
        "old": (5, 3, None), "worse": (9, 3, "C"), "lost": (3, 6, "C"), "alone": (2, 4, "B"), "new": (2, 2, "A"),
    }


def test_one_client_with_most_loans(spark):
    """Thousands of old loans with one successor, each found once."""
    old = spark.range(5000).select(F.concat(F.lit("old"), "id").alias("loan_id"), F.lit(JAN).alias("month"), F.lit("new").alias("successor_id"), F.lit(1.0).alias("v"))
    new = spark.createDataFrame([("new", FEB, None, 7.0)], "loan_id string, month date, successor_id string, v double")
    found = M.successor_values(old.unionByName(new), "v")
    assert found.groupBy("successor_v").count().collect() == [(7.0, 5000)]


def test_regulator_class_of_closed_loans(spark):
    rows = [(D.REPAID, "B"), (D.WRITTEN_OFF, "B"), (4, "B"), (None, None)]
    found = M.regulator_class_next(spark.createDataFrame(rows, "next_bucket int, next_regulator_class string")).collect()
    assert [r.next_regulator_class for r in found] == ["00 Repaid", "F Written off", "B", None]


def test_restructuring_counts(spark):
    rows = [
        # successor, count, next count, reported, next reported
        ("s", 2, 9, 1, 5), (None, 1, 2, 4, None), (None, 1, None, None, None), (None, None, None, None, 3), (None, 0, 1, 0, 0),
    ]
    schema = "successor_id string, event_count int, next_event_count int, restructuring_count int, next_restructuring_count int"
    again, not_again = "Re-restructured", "Not re-restructured"
    found = M.restructuring_counts(spark.createDataFrame(rows, schema)).collect()
    assert [(r.event_count, r.next_event_count, r.next_re_restructured, r.restructuring_count, r.next_restructuring_count) for r in found] == [
        (2, 3, again, 2, 5), (1, 2, again, 4, 2), (1, 1, not_again, 1, 1), (0, 0, not_again, 0, 3), (0, 1, not_again, 0, 1),
    ]


def test_net_repayments(spark):
    rows = [
        # loan, month, successor, balance, next balance at this month's rate
        ("a", JAN, "c", 100.0, 10.0), ("b", JAN, "c", 50.0, None), ("c", JAN, None, None, 60.0), ("c", FEB, None, 60.0, 55.0), ("c", MAR, None, 55.0, None),
    ]
    frame = spark.createDataFrame(rows, "loan_id string, month date, successor_id string, principal_lcy double, next_principal_lcy double")
    found = {r.month: (r.repaid_lcy, r.loans) for r in build.net_repayments(frame, MAR).collect()}
    # The successor's 60 counts once for each loan it replaces.
    assert found == {JAN: (pytest.approx((100 - 10 - 60) + (50 - 60) - 60), 3), FEB: (5, 1)}
