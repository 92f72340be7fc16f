"""The Merkle manifest against a plain recursive version, on made-up rows."""

from hashlib import sha256

import pytest

from rollrate.llm import manifest as module
from rollrate.llm.manifest import manifest

FIELDS = "doc_id long, source string, lang string, n_chars int, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """Root of the nodes, and each node's levels of (left, right) siblings."""
    paths, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf_number in owners[k]:
                    paths[leaf_number].append(("".join(nodes[run.start : k]), "".join(nodes[k + 1 : run.stop])))
        owners = [[n for k in run for n in owners[k]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], paths


def expected(rows, copies):
    """(id, leaf, subroot, root, proof, folded root) of every row, sorted."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted((r[0] is not None, r[0] or 0, leaf(r), k) for k, r in enumerate(rows) if r[2] == lang) for lang in langs]
    trees = [climb([g[2] for g in group]) for group in groups]
    root, above = climb([t[0] for t in trees])
    found = []
    for group, (subroot, paths), further in zip(groups, trees, above, strict=True):
        for (_, _, node, k), path in zip(group, paths, strict=True):
            folded = leaf(copies[k])
            for left, right in path + further:
                folded = digest(left, folded, right)
            found.append((rows[k][0], node, subroot, root, digest(*[a + b for a, b in path + further]), folded, folded == root))
    return sorted(found, key=repr)


@pytest.mark.parametrize("height", [1, 2, 4])
def test_equals_a_plain_merkle_tree(spark, monkeypatch, height):
    monkeypatch.setattr(module, "HEIGHT", height)
    monkeypatch.setattr(module, "BLOCK", 8**height)
    rows = [(k * 7 % 1000, "web", "en", k, f"Text {k}") for k in range(530)]
    rows += [(2000 + k, None, "é" if k % 2 else "z", None, "ß" * k) for k in range(130)]
    rows += [(5000 + k, "s", f"lang{k}", 1, "x") for k in range(9)]
    rows += [(1, "a", None, 2, None), (None, None, "en", None, None), (3, "-", "", 0, ""), rows[5], rows[5]]
    copies = [(*r[:4], r[4].lower() if r[4] and k % 3 else r[4]) for k, r in enumerate(rows)]
    docs = spark.createDataFrame([(*r, c[4], "clash") for r, c in zip(rows, copies, strict=True)], f"{FIELDS}, other string, root string")
    found = manifest(docs, received={"text": "other"}).collect()
    copied = {}
    for row, copy in zip(rows, copies, strict=True):
        copied.setdefault(row, []).append(copy)
    assert sorted([tuple(r) for r in found], key=repr)[:3] == expected(rows, copies)[:3]
    # Equal rows may swap places, so their copies are compared as a whole.
    assert {tuple(r)[:5] for r in found} == {r[:5] for r in expected(rows, copies)}
    assert sum(r.verified for r in found) == sum(r[6] for r in expected(rows, copies))


def test_small_tables(spark):
    assert manifest(spark.createDataFrame([], FIELDS)).count() == 0
    row = (1, "web", "en", 3, "one")
    (found,) = manifest(spark.createDataFrame([row], FIELDS)).collect()
    assert found == (1, leaf(row), leaf(row), leaf(row), digest(), leaf(row), True)
