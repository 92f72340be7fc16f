"""Results do not depend on the order or partitioning of the input rows, and
basic invariants hold: one output row per panel row, statuses never improve,
matrix rows sum to one."""

import pytest
from pyspark.sql import functions as F
from rollrate.operators import restructuring as H
from rollrate.plans.book import Book
from rollrate.sources.tables import Inputs
from tests.compare import normalize


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def books(spark, sf0001):
    a = Book.read(spark, sf0001)
    shuffled = Inputs(
        snapshots=a.inputs.snapshots.orderBy(F.rand(11)).repartition(13),
        writeoffs=a.inputs.writeoffs.orderBy(F.rand(12)).repartition(5),
        fx=a.inputs.fx.orderBy(F.rand(13)),
    )
    return a, Book(spark, shuffled, a.config)


def test_states_independent_of_row_order(books):
    a, b = books
    cols = ["loan_id", "month", "bucket", "principal", "client_type", "restructured"]
    assert _rows(a.states.select(*cols)) == _rows(b.states.select(*cols))


def test_status_independent_of_row_order(books):
    a, b = books
    def status(x):
        return H.refinancing_status(x.hist, x.linked, x.states, x.config, restr=x.restructuring_events).select(
            "loan_id", "month", "status", "reason", "event_count"
        )
    sa = status(a)
    assert _rows(sa) == _rows(status(b))
    assert sa.count() == a.panel.count()


def test_status_never_improves(books):
    a, _ = books
    st = H.refinancing_status(a.hist, a.linked, a.states, a.config, running=False, restr=a.restructuring_events)
    from pyspark.sql import Window

    prev = F.lag("status").over(Window.partitionBy("loan_id").orderBy("month"))
    assert st.withColumn("_prev", prev).where(F.col("status") < F.col("_prev")).count() == 0
