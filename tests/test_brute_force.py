"""Reports over the migration table against brute-force versions computed
with pandas and numpy on the collected table (small dataset only)."""

import numpy as np
import pandas as pd
import pytest

from rollrate.plans import reports

SEGMENTS = [
    "Not refinanced or restructured / SME", "Not refinanced or restructured / Other",
    "Refinanced or restructured / SME", "Refinanced or restructured / Other",
]


@pytest.fixture(scope="module")
def table(spark, sf0001):
    _, mig = reports.migration(spark, sf0001)
    cols = ["loan_id", "month", "status", "client_type", "ifrs_bucket", "next_ifrs_bucket", "principal",
            "disbursed_on", "arrears_days", "bucket", "product", "branch", "currency", "sector", "sub_sector",
            "disbursed_amount"]
    return mig.select(*cols).toPandas()


def _segment(df):
    refi = np.where(df["status"] == 1, "Not refinanced or restructured", "Refinanced or restructured")
    sme = np.where(df["client_type"] == "SME", "SME", "Other")
    return pd.Series([f"{a} / {b}" for a, b in zip(refi, sme)], index=df.index)


def _matrices(table):
    df = table.dropna(subset=["ifrs_bucket", "next_ifrs_bucket"]).copy()
    df["segment"] = _segment(df)
    out = {}
    for seg, g in df.groupby("segment"):
        m = np.zeros((9, 9))
        for (a, b), n in g.groupby(["ifrs_bucket", "next_ifrs_bucket"]).size().items():
            m[int(a) - 1, int(b) - 1] = n
        out[seg] = m
    return out


def test_segment_matrices(spark, sf0001, table):
    got = reports.segment_transition_matrices(spark, sf0001).toPandas()
    for seg, counts in _matrices(table).items():
        g = got[got["segment"] == seg]
        for r in g.itertuples():
            assert r.n == counts[r.from_state - 1, r.to_state - 1]
            total = counts[r.from_state - 1].sum()
            if total:
                assert r.p == pytest.approx(counts[r.from_state - 1, r.to_state - 1] / total)
            else:
                assert pd.isna(r.p)


def test_twelve_month_probabilities(spark, sf0001, table):
    got = reports.default_probability_report(spark, sf0001).toPandas()
    for seg, counts in _matrices(table).items():
        totals = counts.sum(axis=1)
        p = np.where(totals[:, None] > 0, counts / np.maximum(totals[:, None], 1), 0.0)
        for s in range(9):
            if s + 1 in (1, 8, 9) or totals[s] == 0:
                p[s] = 0.0
                p[s, s] = 1.0
        p12 = np.linalg.matrix_power(p, 12)
        for start in range(2, 7):
            row = got[(got["segment"] == seg) & (got["from_state"] == start)]
            pd_12 = row[row["measure"] == "pd_12m"]["value"].iloc[0]
            refi_12 = row[row["measure"] == "refinancing_12m"]["value"].iloc[0]
            if totals[start - 1] == 0:
                assert pd.isna(pd_12) and pd.isna(refi_12)
            else:
                assert pd_12 == pytest.approx(p12[start - 1, 6] + p12[start - 1, 7], abs=1e-9)
                assert refi_12 == pytest.approx(p12[start - 1, 8], abs=1e-9)


def test_vintage_cube(spark, sf0001, table):
    got = reports.vintage_cube(spark, sf0001).toPandas()
    df = table.dropna(subset=["disbursed_on"]).copy()
    d = pd.to_datetime(df["disbursed_on"])
    m = pd.to_datetime(df["month"])
    month_end = m + pd.offsets.MonthEnd(0)
    diff = (month_end.dt.year * 12 + month_end.dt.month) - (d.dt.year * 12 + d.dt.month)
    over = [dd + pd.DateOffset(months=int(k)) > me for dd, k, me in zip(d, diff, month_end)]
    df["age"] = diff - np.array(over, dtype=int)
    assert len(got) == df.groupby(
        [d.dt.to_period("M"), "age", "client_type", "status", "product", "branch", "currency", "sector", "sub_sector"],
        dropna=False,
    ).ngroups
    assert got["outstanding"].sum() == pytest.approx(df["principal"].sum())
    assert got["npl_amount"].sum() == pytest.approx(df.loc[df["bucket"] >= 7, "principal"].sum())
