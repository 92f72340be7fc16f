"""Approximate percentiles stay within 1% of the exact rank, and counts are exact."""

import math

import numpy as np

from rollrate.plans import jobs


def test_rank_error_within_one_percent(spark, sf001):
    got = jobs.approx_portfolio_quantiles(spark, sf001).toPandas()
    exposure = jobs.loan_exposure(spark, sf001).select("month", "principal_lcy").toPandas().dropna()
    for month, g in exposure.groupby("month"):
        values = np.sort(g["principal_lcy"].to_numpy())
        n = len(values)
        rows = got[got["month"] == month]
        assert set(rows["n"]) == {n}
        for r in rows.itertuples():
            target = math.ceil(r.p * n)
            lo = np.searchsorted(values, r.value, side="left") + 1
            hi = np.searchsorted(values, r.value, side="right")
            # some rank the value holds lies within 0.01 n of the exact rank
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
