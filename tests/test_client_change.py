"""Loans that move to another client keep the links of the client they leave."""

import datetime as dt

from pyspark.sql import functions as F

from rollrate.operators import restructuring as H
from tests.builders import book, snapshot


def test_moved_loan_is_replaced_at_its_former_client(spark):
    b = book(spark, [
        snapshot("OLD", "A", 2020, 1, arrears_days=15), snapshot("OLD", "B", 2020, 2),
        snapshot("NEW", "A", 2020, 2, disbursed_on=dt.date(2020, 2, 5), refinanced="Yes"),
    ])
    got = H.replaced_loans(b.hist).select("loan_id", "month", "client_id", "successor_id", "reason").collect()
    assert [tuple(r) for r in got] == [("OLD", dt.date(2020, 2, 1), "A", "NEW", 3)]


def test_new_loan_that_was_old_elsewhere_does_not_hide_the_link(spark):
    # N had a balance under B the month before it starts anew under A.
    start = dt.date(2020, 2, 5)
    b = book(spark, [
        snapshot("N", "B", 2020, 1, disbursed_on=start), snapshot("N", "A", 2020, 2, disbursed_on=start),
        snapshot("OLD", "A", 2020, 1, arrears_days=40),
    ])
    links = H.replacement_links(b.hist).select("old_loan_id", "new_loan_id").collect()
    assert [tuple(r) for r in links] == [("OLD", "N")]
    found = b.linked.select("loan_id", "old_loan_id", "a_excl", F.col("month").cast("string")).collect()
    assert [tuple(r) for r in found] == [("N", "OLD", 40, "2020-02-01")]
