"""Hand-worked scenarios for single rules, on tiny made-up books."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollrate.operators import arrears, currency
from rollrate.operators import restructuring as H
from rollrate.plans import build
from rollrate.sources import text
from tests.builders import FX_SCHEMA, book, frame, month_end, snapshot


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).orderBy(*cols[:2]).collect()]


def test_text_cells_parse(spark):
    from tests.builders import SNAPSHOT_SCHEMA

    cells = {f.name: "NULL" for f in SNAPSHOT_SCHEMA.fields}
    cells.update(report_date="43861", loan_id="L1", client_id="C1", disbursed_amount="abc", arrears_days="15.0",
                 matures_on="43861.0", principal="12.34,000", restructured="YES", source_file="f", source_row=1)
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField(f.name, StringType()) for f in SNAPSHOT_SCHEMA.fields[:-1]]
                        + [StructField("source_row", LongType())])
    df = spark.createDataFrame([tuple(cells[f.name] for f in schema.fields)], schema)
    got = text.ingest(df).rows.collect()[0]
    assert got["report_date"] == dt.date(2020, 1, 31)
    assert got["matures_on"] == dt.date(2020, 1, 31)
    assert got["disbursed_amount"] is None and got["principal"] is None
    assert got["arrears_days"] == 15 and got["restructured"] is True
    assert got["month"] == dt.date(2020, 1, 1)


def test_latest_quote_of_the_month_wins(spark):
    fx = frame(spark, [
        {"report_date": dt.date(2020, 1, 15), "currency": "USD", "fx_rate": 100.0},
        {"report_date": dt.date(2020, 1, 31), "currency": "USD", "fx_rate": 101.0},
    ], FX_SCHEMA)
    got = currency.monthly_fx_rates(fx, "LCU").collect()
    assert {(r["currency"], r["fx_rate"]) for r in got} == {("USD", 101.0), ("LCU", 1.0)}


def test_local_currency_must_be_unique(spark):
    b = book(spark, [snapshot("L1", "C1", 2020, 1), snapshot("L2", "C1", 2020, 1, currency="USD")])
    assert currency.local_currency_frame(b.inputs.snapshots, b.inputs.fx).collect()[0]["currency"] == "LCU"
    b2 = book(spark, [snapshot("L1", "C1", 2020, 1), snapshot("L3", "C1", 2020, 1, currency="GBP")])
    with pytest.raises(Exception, match="GBP"):
        currency.local_currency_frame(b2.inputs.snapshots, b2.inputs.fx).collect()


def test_exposure_and_reporting_currency(spark):
    snaps = [snapshot("L1", "C1", 2020, 1, currency="EUR", principal=100.0, accrued_interest=5.0,
                      accrued_penalty=1.0, collateral=20.0)]
    fx = [{"report_date": month_end(2020, 1), "currency": "EUR", "fx_rate": 2.0},
          {"report_date": month_end(2020, 1), "currency": "USD", "fx_rate": 4.0}]
    b = book(spark, snaps + [snapshot("L2", "C1", 2020, 1)], fx=fx)
    r = b.reporting.where("loan_id = 'L1'").collect()[0]
    assert (r["total_exposure"], r["net_principal"], r["principal_lcy"], r["principal_fcy"]) == (86.0, 80.0, 200.0, 50.0)


def test_raw_buckets(spark):
    days = [None, 0, 1, 30, 31, 90, 91, 360, 361]
    snaps = [snapshot(f"L{i}", "C1", 2020, 1, arrears_days=d) for i, d in enumerate(days)]
    snaps.append(snapshot("LP", "C1", 2020, 1, principal=1.0, arrears_days=400))
    b = book(spark, snaps)
    got = dict(rows(b.states, "loan_id", "raw_bucket"))
    assert [got[f"L{i}"] for i in range(len(days))] == [2, 2, 4, 4, 5, 6, 7, 15, 16]
    assert got["LP"] == 1


def test_writeoff_is_sticky_unless_moratorium(spark):
    wo = [{"report_date": month_end(2020, 2), "loan_id": "L1", "client_id": "C1",
           "written_off_on": dt.date(2020, 2, 10), "principal_at_writeoff": 100.0},
          {"report_date": month_end(2020, 2), "loan_id": "L2", "client_id": "C2",
           "written_off_on": dt.date(2020, 2, 10), "principal_at_writeoff": 100.0}]
    snaps = [snapshot("L1", "C1", 2020, m) for m in (1, 2, 3)]
    snaps += [snapshot("L2", "C2", 2020, m, in_moratorium="Yes" if m == 2 else "No") for m in (1, 2, 3)]
    b = book(spark, snaps, writeoffs=wo)
    got = rows(b.states, "loan_id", "month", "bucket")
    assert [g[2] for g in got if g[0] == "L1"] == [2, 18, 18]
    assert [g[2] for g in got if g[0] == "L2"] == [2, 3, 2]


def test_term_changes(spark):
    snaps = [
        snapshot("A", "C1", 2020, 1, nominal_rate=0.20), snapshot("A", "C1", 2020, 2, nominal_rate=0.19),
        snapshot("B", "C2", 2020, 1, nominal_rate=0.20), snapshot("B", "C2", 2020, 2, nominal_rate=0.199),
        snapshot("G", "C3", 2020, 1, nominal_rate=0.20), snapshot("G", "C3", 2020, 3, nominal_rate=0.19),
    ]
    b = book(spark, snaps)
    got = H.term_changes(b.hist, b.config).collect()
    assert [(r["loan_id"], r["month"], r["reason"]) for r in got] == [("A", dt.date(2020, 2, 1), 7)]


def test_principal_increase(spark):
    snaps = [
        snapshot("A", "C1", 2020, 1, principal=100.0, arrears_days=10), snapshot("A", "C1", 2020, 2, principal=102.0),
        snapshot("B", "C2", 2020, 1, principal=100.0, arrears_days=10), snapshot("B", "C2", 2020, 2, principal=101.0),
    ]
    b = book(spark, snaps)
    got = H.principal_increase(b.hist, b.config).collect()
    assert [(r["loan_id"], r["reason"], r["event_count"]) for r in got] == [("A", 1, 0)]


@pytest.fixture(scope="module")
def migration_book(spark):
    """One book holding several independent scenarios (one client each), plus a
    filler loan that keeps the last month late."""
    s = []
    # hidden refinancing: old loan 15 days late with 61 days to maturity, then an unflagged new loan
    s += [snapshot("R_OLD", "CR", 2020, 1, arrears_days=15, matures_on=dt.date(2020, 4, 1)),
          snapshot("R_OLD", "CR", 2020, 2, arrears_days=0),
          snapshot("R_NEW", "CR", 2020, 2, disbursed_on=dt.date(2020, 2, 5))]
    # same with 60 days left: nothing
    s += [snapshot("N_OLD", "CN", 2020, 1, arrears_days=15, matures_on=dt.date(2020, 3, 31)),
          snapshot("N_NEW", "CN", 2020, 2, disbursed_on=dt.date(2020, 2, 5))]
    # hidden restructuring: old loan 45 days late, then gone; unflagged new loan
    s += [snapshot("S_OLD", "CS", 2020, 1, arrears_days=45),
          snapshot("S_NEW", "CS", 2020, 2, disbursed_on=dt.date(2020, 2, 5))]
    # uneven amount
    s += [snapshot("U1", "CU", 2020, 2, disbursed_on=dt.date(2020, 2, 3), disbursed_amount=1000.5),
          snapshot("U2", "CV", 2020, 2, disbursed_on=dt.date(2020, 2, 3), disbursed_amount=1000.0)]
    # reported refinanced successor while the old loan lives on
    s += [snapshot("P_OLD", "CP", 2020, 1), snapshot("P_OLD", "CP", 2020, 2),
          snapshot("P_NEW", "CP", 2020, 2, disbursed_on=dt.date(2020, 2, 5), refinanced="Yes")]
    # reported restructured in January only, months Jan, Feb, Apr
    s += [snapshot("T", "CT", 2020, 1, restructured="Yes"), snapshot("T", "CT", 2020, 2),
          snapshot("T", "CT", 2020, 4)]
    # collateral drawn while the bucket improves
    s += [snapshot("K", "CK", 2020, 1, collateral=50.0, arrears_days=10), snapshot("K", "CK", 2020, 2, collateral=0.0)]
    # loans that vanish at 360 and 361 days
    s += [snapshot("V360", "CW", 2020, 1, arrears_days=360), snapshot("V361", "CX", 2020, 1, arrears_days=361)]
    # contamination: one client, loans in IFRS 2 and 7; the first closes
    s += [snapshot("M1", "CM", 2020, 1), snapshot("M2", "CM", 2020, 1, arrears_days=100),
          snapshot("M2", "CM", 2020, 2, arrears_days=130)]
    # filler keeps the panel running to June
    s += [snapshot("FILL", "CF", 2020, m) for m in range(1, 7)]
    b = book(spark, s)
    return b, build.migration_table(b)


def _row(mig, loan, y, m):
    return mig.where((F.col("loan_id") == loan) & (F.col("month") == dt.date(y, m, 1))).collect()[0]


def test_hidden_refinancing(migration_book):
    b, mig = migration_book
    assert _row(mig, "R_NEW", 2020, 2)["reason"] == 2
    assert _row(mig, "N_NEW", 2020, 2)["reason"] is None


def test_hidden_restructuring_follows_successor(migration_book):
    b, mig = migration_book
    assert _row(mig, "S_NEW", 2020, 2)["reason"] == 9
    old = _row(mig, "S_OLD", 2020, 1)
    assert (old["successor_id"], old["next_status"], old["next_ifrs_bucket"]) == ("S_NEW", 4, 9)


def test_uneven_amount(migration_book):
    b, mig = migration_book
    assert _row(mig, "U1", 2020, 2)["reason"] == 6
    assert _row(mig, "U2", 2020, 2)["reason"] is None


def test_replaced_by_reported_successor(migration_book):
    b, mig = migration_book
    old = _row(mig, "P_OLD", 2020, 2)
    # status 5 with reason 3 before the reported flags are reconciled, then 4
    assert (old["reason"], old["event_count"], old["status"]) == (3, 1, 4)


def test_sticky_status_and_running_count(migration_book):
    b, mig = migration_book
    got = [(r["status"], r["event_count"]) for r in mig.where("loan_id = 'T'").orderBy("month").collect()]
    assert got == [(5, 1), (4, 1), (4, 0)]


def test_savings_use(migration_book):
    b, mig = migration_book
    jan, feb = _row(mig, "K", 2020, 1), _row(mig, "K", 2020, 2)
    assert jan["next_savings_use"] == "Improved status using savings"
    assert feb["savings_use"] == "Did not change status using savings"


def test_vanishing_loans(migration_book):
    b, mig = migration_book
    assert _row(mig, "V360", 2020, 1)["next_bucket"] == 1
    assert _row(mig, "V361", 2020, 1)["next_bucket"] == 17


def test_client_contamination(migration_book):
    b, mig = migration_book
    m1, m2 = _row(mig, "M1", 2020, 1), _row(mig, "M2", 2020, 1)
    assert m1["client_bucket"] == m2["client_bucket"] == 7


def test_one_row_per_panel_row(migration_book):
    b, mig = migration_book
    assert mig.count() == b.panel.count()
    assert mig.select("loan_id", "month").distinct().count() == mig.count()
