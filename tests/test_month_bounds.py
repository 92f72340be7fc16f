"""The book's first and last month come from rows that cleaning keeps: a raw
row without a client id does not widen the range. All rows are made up."""

import datetime as dt

from tests.builders import book, snapshot


def test_month_bounds_ignore_rows_without_client(spark):
    snaps = [
        snapshot("L1", "C1", 2020, 3),
        snapshot("L1", "C1", 2020, 4, report_date=dt.date(2020, 4, 28)),
        snapshot("L2", "C2", 2020, 5),
        snapshot("L3", None, 2021, 1),
    ]
    b = book(spark, snaps)
    assert b.month_bounds == (dt.date(2020, 3, 1), dt.date(2020, 5, 1))
    assert (b.first_month, b.last_month) == b.month_bounds
