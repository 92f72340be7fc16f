"""Loan families, expected loss, default bands, principal movement, yearly
profiles and the month's close, on made-up books and against plain versions."""

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollrate.operators import cashflow, credit_risk, families, year_profile
from rollrate.plans import risk_jobs
from rollrate.sinks.summaries import with_new_months
from tests.compare import normalize


def month(n):
    return dt.date(2019 + n // 12, n % 12 + 1, 1)


# -- loan families ---------------------------------------------------------


def plain_families(rows):
    first, last = {}, {}
    for loan, m, _ in rows:
        first[loan], last[loan] = min(m, first.get(loan, m)), max(m, last.get(loan, m))
    parent = {}
    for loan, _, successor in rows:
        if successor and first[loan] < first[successor]:
            parent[successor] = min(loan, parent.get(successor, loan))
    found = []
    for loan in first:
        root, steps = loan, 0
        while root in parent:
            root, steps = parent[root], steps + 1
        months = (last[loan].year - first[root].year) * 12 + last[loan].month - first[root].month
        found.append((loan, root, steps, first[root], last[loan], months))
    return sorted(found)


def test_loan_families(spark):
    pick = random.Random(2)
    rows = []
    # A chain of 40 replacements, and an umbrella client whose old loans share successors.
    rows += [(f"chain{k:02d}", month(k), f"chain{k + 1:02d}" if k < 40 else None) for k in range(41)]
    for k in range(600):
        start = pick.randrange(30)
        rows += [(f"u{k:03d}", month(start), None), (f"u{k:03d}", month(start + 1), f"u{pick.randrange(0, 600, 50):03d}")]
    successors = {r[2] for r in rows} - {r[0] for r in rows} - {None}
    assert not successors
    frame = spark.createDataFrame(rows, "loan_id string, month date, successor_id string")
    found = sorted(tuple(r) for r in families.loan_families(frame).collect())
    assert found == plain_families(rows)
    assert max(r[2] for r in found) == 40


# -- default probabilities and losses ------------------------------------------


def test_expected_loss(spark):
    book = spark.createDataFrame(
        [
            ("A", 2, 100.0, 2.0, 1.0, None, 0.5), ("A", 2, -40.0, 2.0, None, None, None), ("A", 2, None, None, 9.0, 9.0, 9.0),
            ("A", 7, 50.0, 1.0, 10.0, 0.0, 0.0), ("B", 3, 80.0, 1.0, 0.0, 0.0, 0.0), ("B", 1, 5.0, 1.0, 0.0, 0.0, 0.0),
            ("B", 8, None, None, None, None, None),
        ],
        "segment string, state int, total_exposure_lcy double, fx_rate double, ifrs_llp_principal double, ifrs_llp_interest double, ifrs_llp_penalty double",
    )
    likely = spark.createDataFrame([("A", 2, 0.1), ("B", 3, None)], "segment string, start_state int, pd double")
    found = {(r.segment, r.state): tuple(r)[2:] for r in credit_risk.expected_loss(book, likely, 0.6).collect()}
    assert found.keys() == {("A", 2), ("A", 7), ("B", 3), ("B", 8)}
    assert found["A", 2] == pytest.approx((3, 100, 0.1, 0.6, 6, 3, 3))
    assert found["A", 7] == pytest.approx((1, 50, 1, 0.6, 30, 10, 20))
    assert found["B", 3] == (1, 80, None, 0.6, None, 0, None)
    assert found["B", 8] == (1, 0, 1, 0.6, 0, 0, 0)


def test_resamples_draw_whole_clients(spark, monkeypatch):
    monkeypatch.setattr(credit_risk, "GROUP_CLIENTS", 50)
    random_moves = np.random.default_rng(3)
    rows, per_client = [], []
    for client in range(200):
        moves = int(random_moves.integers(0, 9)) if client else 300  # one client holds a large share
        worse = int(random_moves.binomial(moves, random_moves.beta(1, 4)))
        per_client.append((moves, worse))
        rows += [(f"c{client}", 2, 7 if k < worse else 2) for k in range(moves)]
    pairs = spark.createDataFrame(rows, "client_id string, from_state int, to_state int")
    clients = spark.createDataFrame([(f"c{k}",) for k in range(200)], "client_id string")
    found = credit_risk.resampled_matrices(pairs, clients, 400, 5).where("from_state = 2 and to_state = 7")
    shares = np.array([r.p for r in found.collect()])
    assert len(shares) == 400 and normalize([tuple(r) for r in found.collect()]) == normalize(
        [tuple(r) for r in credit_risk.resampled_matrices(pairs.repartition(7), clients, 400, 5).where("from_state = 2 and to_state = 7").collect()]
    )
    moves, worse = np.array(per_client).T
    drawn = np.random.default_rng(9).integers(0, 200, (20_000, 200))
    plain = worse[drawn].sum(axis=1) / moves[drawn].sum(axis=1)
    for low, high, q in ((0.005, 0.045, 0.025), (0.4, 0.6, 0.5), (0.955, 0.995, 0.975)):
        assert np.quantile(plain, low) <= np.quantile(shares, q) <= np.quantile(plain, high)


def test_band_holds_the_probability(spark, sf0001):
    rows = risk_jobs.default_probability_bands(spark, sf0001, samples=100).collect()
    assert [r.start_state for r in sorted(rows)] == [2, 3, 4, 5, 6]
    assert all(0 <= r.lower <= r.upper <= 1 for r in rows if r.pd is not None)
    assert any(r.lower < r.pd < r.upper for r in rows)


# -- principal over time -----------------------------------------------------------


def test_principal_movement(spark):
    t = [month(k) for k in range(3)]
    rows = [
        # loan, month, currency, principal, written off, date, successor
        ("steady", t[0], "A", 100.0, False, None, None), ("steady", t[1], "A", 80.0, False, None, None), ("steady", t[2], "A", 95.0, False, None, None),
        ("old", t[0], "A", 50.0, False, None, "heir"), ("heir", t[1], "A", 60.0, False, None, None), ("heir", t[2], "B", 60.0, False, None, None),
        ("lost", t[0], "A", 30.0, False, t[1], None), ("bad", t[0], None, 20.0, False, t[1], None), ("bad", t[1], None, 20.0, True, t[1], None),
        ("alive", t[0], "B", 70.0, False, None, "heir2"), ("alive", t[1], "B", 65.0, False, None, None), ("heir2", t[1], "B", 10.0, False, None, None),
        ("gone", t[1], "B", 5.0, False, None, None),
    ]
    frame = spark.createDataFrame(rows, "loan_id string, month date, currency string, principal double, written_off boolean, written_off_on date, successor_id string")
    rates = spark.createDataFrame([(t[0], "A", 2.0), (t[1], "A", 3.0), (t[1], "B", 1.0)], "month date, currency string, fx_rate double")
    found = {(r.month, r.currency): tuple(r)[2:] for r in cashflow.principal_movement(frame, rates, t[0], t[2]).collect()}
    # opening, disbursed, increased, repaid, replaced, written off, closing, effect of the rate
    assert found == {
        (t[1], "A"): (180, 0, 0, -20, 10, -30, 140, 140),
        (t[1], None): (20, 0, 0, 0, 0, -20, 0, None),
        (t[1], "B"): (70, 15, 0, -5, 0, 0, 80, None),
        (t[2], "A"): (140, 0, 15, -60, 0, 0, 95, None),
        (t[2], "B"): (80, 0, 60, -80, 0, 0, 60, None),
        (t[2], None): (0, 0, 0, 0, 0, 0, 0, None),
    }


def test_movement_adds_up(spark, sf0001):
    rows = risk_jobs.principal_movement(spark, sf0001).collect()
    for r in rows:
        assert r.opening + sum(r[name] for name in cashflow.MOVEMENTS) == pytest.approx(r.closing, abs=0.01)
    assert all(any(abs(r[name]) > 0 for r in rows) for name in cashflow.MOVEMENTS)


def test_trailing_year(spark, monkeypatch):
    monkeypatch.setattr(year_profile, "KEPT", 2048)
    pick = np.random.default_rng(8)
    rows = []
    for m in range(14):
        for client in pick.integers(0, 9000, 4000).tolist():
            value = None if client % 50 == 0 else float(round(pick.lognormal(5, 1)))
            rows.append((month(m), f"c{client}", f"l{client % 700}", value))
    frame = spark.createDataFrame(rows, "month date, client_id string, loan_id string, principal_lcy double")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/profiles"

    def profile(book):
        kept = with_new_months(book, folder, year_profile.SUMMARY, lambda new: year_profile.summaries(new, 5))
        return {r.month: r for r in year_profile.trailing_year(kept).collect()}

    early = profile(frame.where(F.col("month") < F.lit(month(12))))
    found = profile(frame)
    assert {m: found[m] for m in early} == early and len(found) == 14
    for m, row in found.items():
        period = [r for r in rows if 0 <= (m.year - r[0].year) * 12 + m.month - r[0].month < 12]
        assert row.loan_months == len(period)
        assert row.loans == len({r[2] for r in period})  # few enough to be exact
        assert row.clients == pytest.approx(len({r[1] for r in period}), rel=0.08)
        values = np.sort([r[3] for r in period if r[3] is not None])
        for p, value in ((0.5, row.median_lcy), (0.95, row.p95_lcy)):
            ranks = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            wanted = np.ceil(p * len(values))
            assert value in values and ranks[0] - 0.01 * len(values) <= wanted <= ranks[1] + 0.01 * len(values)


# -- closing a month -----------------------------------------------------------------
