"""Odd pages, labels, links and histograms, all made up."""

import random
from itertools import combinations

import numpy as np

from rollrate.llm import embedding_duplicates
from rollrate.llm.embedding_duplicates import near_duplicate_vectors, table_shape
from rollrate.llm.main_text import with_main_text
from rollrate.llm.packing import bucket_lengths
from rollrate.llm.url_rules import Rule, url_verdicts

ARTICLE = "<article><h1>Title</h1><p>First part of it.<p>Second part.</article>"
TEXT = "Title First part of it. Second part."


def test_no_page_stops_the_others(spark):
    pick = random.Random(6)
    page = f"<html><head><title>t</title></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><div class='x' id=y>{ARTICLE}</div><!-- c --><br/></body></html>"
    pieces = ["<![", "<!", "<", ">", "&#", "&#x110000;", "&bogus;", "</", "<!--", "-->", "]]>", "<![CDATA[x]]>", "\0", "'", '"', "<svg>", "</p>", "<?php", "<a b=c d"]
    pages = []
    for _ in range(3000):
        html = page
        for _ in range(pick.randrange(1, 6)):
            at = pick.randrange(len(html) + 1)
            html = html[:at] + pick.choice(pieces) + html[at + pick.randrange(4) :]
        pages.append(html)
    found = with_main_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string"))
    assert found.where("text is not null and n_chars = length(text)").count() == 3000


def test_marks_sections_and_nested_templates(spark):
    pages = [
        ARTICLE.replace("<article", "<article data-main='app'"),
        ARTICLE.replace("<p>Second", "<![foo[x]]><![ x ]><![if IE]><![endif]><p>Second"),
        ARTICLE.replace("<p>Second", "<template>a<template>b</template>c</template><p>Second"),
    ]
    found = with_main_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).sort("page_id").collect()
    assert found[0].text == found[2].text == TEXT
    assert found[1].text.startswith("Title First") and found[1].text.endswith("Second part.")


def test_labels_with_slashes_and_mixed_lengths(spark):
    vector = np.arange(1.0, 17.0)
    kinds = [("a/b", 16), ("a/c", 16), ("a", 16), ("a/16", 16), ("a/b", 8), ("a/b/8", 8), ("", 16)]
    rows = [(k, (vector[: kinds[k % 7][1]] * (1 + k)).tolist(), kinds[k % 7][0]) for k in range(21)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {k: (2, k % 7) for k in range(21)}


def test_work_per_vector_stays_level():
    """Vectors met in all tables together, for a thousand times as many vectors."""
    met = []
    for vectors in (10_000, 100_000, 1_000_000, 10_000_000):
        tables, bits = table_shape(vectors, 0.98)
        met.append(tables * vectors / 2**bits)
    assert max(met) < 4 * min(met) and met[-1] < 1500


def test_recall_with_more_bits(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "MET", 1)  # as many bits as 64 times the vectors would have
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(300, 48))
    noise = pick.uniform(0.05, 0.2, (3000, 1)) * pick.normal(size=(3000, 48))
    vectors = centres[pick.integers(0, 300, 3000)] + noise
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98).sum() - len(unit)
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = sum(r.n_links for r in near_duplicate_vectors(table).collect())
    assert near > 1000 and 0.98 * near <= found <= near


def test_references_in_links_and_equal_rules(spark):
    link = '<link rel="canonical" href="{}">'.format
    queries = ["a=1&amp;b=2", "a=1&#38;b=2", "a=1&#x26;b&#61;2", "a=1&b=2", "a=1&amp;amp;b=2"]
    rows = [(k, f"http://a.org/{k}", link(f"http://mid.org/p?{query}")) for k, query in enumerate(queries)]
    rows += [(10, "http://mid.org/p?a=1&b=2", link("http://bad.net/p")), (11, "http://both.org/x", "")]
    rules = [Rule("block", "bad.net", "/p"), Rule("block", "both.org"), Rule("allow", "both.org")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(pages, rules).collect()}
    assert {k for k, (_, verdict) in found.items() if verdict == "block"} == {0, 1, 2, 3, 10}
    assert found[11] == ("both.org/", "allow")


def test_bucket_lengths_are_the_best_ones():
    pick = random.Random(3)
    for _ in range(30):
        histogram = {n: pick.randrange(1, 50) for n in pick.sample(range(1, 40), 8)}
        lengths = sorted(histogram)

        def padding(chosen):
            return sum(count * (min(c for c in chosen if c >= n) - n) for n, count in histogram.items())

        best = min(padding([*chosen, lengths[-1]]) for chosen in combinations(lengths[:-1], 2))
        assert padding(bucket_lengths(histogram, 3)) == best
