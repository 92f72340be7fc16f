"""Near-duplicate groups against a comparison of every pair."""

import random

from rollrate.llm.components import connected_components
from rollrate.llm.near_duplicates import near_duplicates, without_near_duplicates


def shingles(text, width):
    words = (text or "").split()
    run = min(width, len(words))
    return {tuple(words[k : k + run]) for k in range(len(words) - run + 1)} if words else set()


def groups(rows, width):
    sets = {key: shingles(text, width) for key, text in rows}
    label = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_groups_match_comparing_every_pair(spark):
    source = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "one"), (4, " \n")]
    for start in range(12):
        words = source.choices(vocabulary, k=60)
        for _ in range(5):
            words = list(words)
            words[source.randrange(60)] = source.choice(vocabulary)
            rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for width in (2, 5):
        found = near_duplicates(docs, width=width).collect()
        assert {r.doc_id: r.component_id for r in found} == groups(rows, width)
        assert {r.doc_id: r.n_shingles for r in found} == {k: len(shingles(t, width)) for k, t in rows}
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_an_id_with_two_texts_has_the_links_of_both(spark):
    text = lambda name, changed=0: " ".join(f"{name}{k}" if k >= changed else f"other{name}{k}" for k in range(200))
    # Ids 2 and 4 to 8 are near the first text of id 3, but not near enough for a link.
    rows = [(3, text("a")), (3, text("b")), (9, text("b", 4)), (2, text("a", 30))]
    rows += [(k, f"{text('a', 30 + k)} end{k}") for k in range(4, 9)]
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1).collect()}
    assert found[3] == found[9] == 3 and found[2] == 2


def test_one_document_of_a_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(5, text, 1), (7, text, 2), (7, text, 2), (None, text, 3), (9, "other words", 4), (9, "other words", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")
    kept = sorted((r.doc_id or 0, r.id) for r in without_near_duplicates(docs).collect())
    assert kept == [(0, 3), (5, 1), (9, 4)]
    assert without_near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 120)}
