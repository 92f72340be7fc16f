"""Salted joins return exactly what plain joins return, also for a key that
holds most rows, for keys without a match and for NULL keys; only hot keys
are copied."""

import pytest

from rollrate.functions.skew import hot_keys, key_rows, lookup_join, salted_join
from tests.compare import normalize

KEYS = ["client_id", "month"]


def _frames(spark):
    # made-up loans: client C0 holds most rows, C9 has no summary row, one row has no client
    big = [(f"L{i}", "C0" if i % 10 else f"C{i % 7}", i % 3) for i in range(600)]
    big += [("LX", "C9", 1), ("LN", None, 1)]
    small = [("C0", 0, "a"), ("C0", 1, "b"), ("C0", 2, "c")] + [(f"C{j}", m, "z") for j in range(1, 7) for m in range(3)]
    small += [(None, 1, "n")]
    b = spark.createDataFrame(big, "loan_id string, client_id string, month int")
    s = spark.createDataFrame(small, "client_id string, month int, tag string")
    return b, s


@pytest.mark.parametrize("share", [1 / 1024, 0.05])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how, share):
    b, s = _frames(spark)
    got = salted_join(b, s, KEYS, how, salts=7, share=share)
    want = b.join(s, KEYS, how)
    assert got.columns == want.columns
    assert normalize([tuple(r) for r in got.collect()]) == normalize([tuple(r) for r in want.collect()])


def test_only_keys_over_the_share_are_hot(spark):
    b, _ = _frames(spark)
    hot = {(r["client_id"], r["month"]) for r in hot_keys(key_rows(b, KEYS), KEYS, share=0.05).collect()}
    # C0 holds 180 of 602 rows in each month; every other key holds at most 10
    assert hot == {("C0", 0), ("C0", 1), ("C0", 2)}


@pytest.mark.parametrize("max_rows", [0, 1000])
def test_lookup_join_equals_plain_join(spark, max_rows):
    b, s = _frames(spark)
    got = lookup_join(b, s, KEYS, salts=7, max_rows=max_rows)
    want = b.join(s, KEYS)
    assert got.columns == want.columns
    assert normalize([tuple(r) for r in got.collect()]) == normalize([tuple(r) for r in want.collect()])
