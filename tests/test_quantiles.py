"""Distributed exact quantiles against a brute-force sort, with ties, a
single-value group and more partitions than distinct values."""

import random

import numpy as np
import pytest

from rollrate.operators.quality import exact_quantiles


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_exact_quantiles_match_sorting(spark, partitions):
    rng = random.Random(7)
    data = {
        "ties": [float(rng.choice([0, 0, 0, 1, 2, 5])) for _ in range(500)],
        "spread": [rng.uniform(-1e6, 1e6) for _ in range(1000)],
        "one": [3.5],
        "two": [1.0, 2.0],
    }
    rows = [(k, v) for k, vs in data.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["k"], r["p"]): r["value"] for r in exact_quantiles(df, "k", "v", probs, partitions).collect()}
    for k, vs in data.items():
        for p in probs:
            assert got[(k, p)] == pytest.approx(float(np.quantile(np.array(vs), p, method="linear")), rel=1e-12, abs=1e-9)
