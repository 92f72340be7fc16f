"""Corpus operators on small tables that the tests make up."""

import math
import os
import re
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollrate.llm import embedding_duplicates, licences
from rollrate.llm.embedding_duplicates import near_duplicate_vectors
from rollrate.llm.licences import TEMPLATES, licence_notices
from rollrate.llm.main_text import with_main_text
from rollrate.llm.mixing import mixed
from rollrate.llm.packing import Packing, batches, bucket_lengths
from rollrate.llm.quality_model import scored, train
from rollrate.llm.quality_rules import COMMON_WORDS, MEASURES, judged, measured, passing, references
from rollrate.llm.token_files import read_token_files, write_token_files
from rollrate.llm.url_rules import Rule, url_verdicts

DOCS = "doc_id long, lang string, source string, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts, with nulls, repeated rows and odd white space."""
    texts = ["the cat and the dog " * 30, "short", "", None, "a\n\n b\t c  \x1cd", "line one\nline one\nx", "Über straße ñ 漢字 <|endoftext|>!" * 3]
    texts += ["It's l'été, x.\n\nNext\nline\n indented  twice...) don't!", "ab1 a1b µª ß÷× word，***\n", "a  <|endoftext|> b\x85c\xa0d"]
    rows = [(k, "en", "web" if k % 3 else None, t) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None)], DOCS)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, tokenizer, tmp_path):
    write_token_files(docs, f"{tmp_path}/tokens", tokenizer, end_id=2)
    found = read_token_files(spark, f"{tmp_path}/tokens").sort("start").collect()
    model, at = Tokenizer.from_file(tokenizer), 0
    rows = sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    for row, want in zip(found, rows, strict=True):
        ids = [*model.encode(want.text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.tokens) == (want.doc_id, at, len(ids), ids)
        at += len(ids)


def test_batches_place_every_token_once(spark, docs, tokenizer):
    packing = Packing(longest=32, buckets=3, budget=64)
    found = batches(docs, tokenizer, packing).toPandas()
    model = Tokenizer.from_file(tokenizer)
    assert found.n_tokens.sum() == sum(len(model.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert not found.duplicated(["bucket", "batch", "slot"]).any()
    assert (found.n_tokens <= found.bucket).all() and found.bucket.nunique() <= 3
    assert (found.groupby(["bucket", "batch"]).bucket.sum() <= 64).all()
    assert batches(docs.limit(0), tokenizer, packing).count() == 0


def test_bucket_lengths_pad_least():
    histogram = {1: 5, 3: 2, 4: 9, 8: 1, 9: 4, 15: 2}
    padding = lambda ends: sum(n * (min(e for e in ends if e >= k) - k) for k, n in histogram.items())
    for buckets in (1, 2, 3, 4):
        best = min(padding([*c, 15]) for c in combinations([1, 3, 4, 8, 9], buckets - 1))
        found = bucket_lengths(histogram, buckets)
        assert padding(found) == best and len(found) <= buckets


def test_mixture_follows_the_weights(spark):
    rows = [(k, "a" if k < 3000 else None if k < 3100 else "b", "x" * 10, k) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copy int")
    found = mixed(docs, {"a": 0.25, "b": 0.75}).groupBy("source").count().collect()
    assert {r.source for r in found} == {"a", "b"}
    for row in found:
        assert math.isclose(row["count"], 4000 * {"a": 0.25, "b": 0.75}[row.source], rel_tol=0.1)
    assert mixed(docs).columns == ["doc_id", "source", "text", "copy"]
    assert mixed(docs.limit(0)).count() == 0


def test_quality_model_on_held_out_documents(spark):
    good = [f"plain words about topic{k} and more plain text" for k in range(120)]
    bad = [f"buy$$$ now### topic{k}*** cheap%%% deal$$$ here&&&" for k in range(120)]
    rows = [(k, text, int(k < 120)) for k, text in enumerate(good + bad)] + [(999, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train(docs.drop("quality"), docs.where("doc_id % 4 != 0").select("doc_id", "quality"))
    found = scored(docs, model).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= 0.5) == bool(r.quality) for r in found if r.quality is not None)


def rule_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rule_measures_match_counting(docs):
    rows = measured(docs)
    found = judged(rows, references(rows)).select("row.text", *MEASURES, "base_failed", "kept").collect()
    for row in found:
        assert tuple(row[m] for m in MEASURES) == rule_measures(row.text)
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.kept and row.base_failed)
    assert passing(docs.limit(0)).columns == docs.columns


def test_text_without_common_words_is_rejected(spark):
    random = np.random.default_rng(5)
    plain = lambda n, share: " ".join(random.choice(COMMON_WORDS["en"]) if random.random() < share else f"word{chr(97 + k % 26)}{k}" for k in range(n))
    rows = [(k, "en", None, plain(60 + 20 * k, 0.2)) for k in range(40)] + [(100 + n, "en", None, plain(n, 0)) for n in (50, 80, 700)]
    kept = {r.doc_id for r in passing(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == set(range(40))


def test_url_rules_follow_links_and_allow_wins(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "http://a.org/x", link("http://Bad.net/1")),
        (2, "http://a.org/y", "<meta http-equiv=refresh content='0; url=/x'>"),
        (3, "http://good.com/z", link("http://bad.net/1")),
        (4, "http://b.org/", None),
        (5, None, None),
        (6, "no scheme", ""),
        (7, "http://x.good.com/en/1?q#f", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [Rule("block", "bad.net"), Rule("block", "good.com", "/en/"), Rule("allow", "com")]
    found = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(pages, rules).collect()}
    assert found[3] == ("com/", "allow") and found[7] == ("good.com/en/", "block")
    assert found[1] == found[2] == (None, "allow")  # page 3, explicitly allowed, is an alias
    assert found[4] == found[5] == found[6] == (None, "allow")
    blocked = {r.page_id: r.verdict for r in url_verdicts(pages.where("page_id != 3"), rules).collect()}
    assert blocked[1] == blocked[2] == "block"


def test_relative_links_are_followed(spark):
    link = '<link rel="canonical" href="{}">'.format
    targets = ["next.html", "./x/../next.html", "../b/next.html", "../../../b/next.html", "/b/c/../next.html", "http://bad.net/b/./next.html"]
    rows = [(k, f"http://bad.net/b/{k}?q", link(target)) for k, target in enumerate(targets)]
    rows += [(10, "http://bad.net/b/next.html", link("http://a.org/end")), (11, "http://a.org/list", link("?id=2")), (12, "http://a.org/list?id=2", link("end"))]
    rows += [(13, "http://a.org/other", link("mailto:end")), (14, "http://a.org", link("end"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_verdicts(pages, [Rule("block", "bad.net", "/b/next.html")]).collect()}
    assert found == {r[0]: "allow" if r[0] == 13 else "block" for r in rows}


def test_vector_links_match_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 7)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 16))
    vectors = [(centres[k % 6] + random.normal(size=16) * 0.05).tolist() for k in range(90)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)] + [(90 + k, vectors[0], 0) for k in range(5)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, vectors[0], None), (104, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in rows}
    labels = {k: label for k, _, label in rows}
    near = {a: {b for b in unit if b != a and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98} for a in unit}
    recall = sum(found[a][0] for a in unit) / sum(map(len, near.values()))
    assert 0.99 <= recall <= 1 and all(found[a][0] <= len(near[a]) for a in unit)
    assert all(found[k] == (0, k) for k in (100, 101, 102, 103, 104))


def test_main_text_leaves_the_surroundings_out(spark):
    page = (
        "<html><head><title>t</title><script>x</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-banner'>We use cookies</div><article><h1>Title &amp; more</h1><p>First <b>bo</b>ld\n text.<p>Second part.</article>"
        "<section class='comments'><p>Nice read</p></section><footer>Imprint</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in with_main_text(pages).collect()}
    text = "Title & more First bold text. Second part."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_main_text_of_a_page_without_an_end_of_its_head(spark):
    start = "<html><head><meta charset=utf-8><title>t</title><noscript><img src=x></noscript><style>p {}</style>"
    article = "<article><h1>Title</h1><p>First part of it.<p>Second part.</article></html>"
    pages = [start + "</head><body>" + article, start + "<body>" + article, start + article, article]
    found = with_main_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).collect()
    assert [r.text for r in found] == ["Title First part of it. Second part."] * len(pages)


def test_every_licence_template_is_found(spark):
    lines = {text: family for family, texts in TEMPLATES.items() for text in texts} | {"All rights reserved.": "unknown"}
    found = licence_notices(spark.createDataFrame([(1, "\n\n".join(lines))], "doc_id long, text string")).collect()
    assert {r.notice: r.family for r in found} == lines


def test_wrapped_licence_notices_are_whole(spark):
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License"
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software"
    text = "\n".join(["Some words about", gpl, "", "The end of this.", "Released under the MIT License.", mit, "", "last"])
    found = licence_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    want = [(1, gpl, "gpl", True), (5, "Released under the MIT License.", "mit", True), (6, mit, "mit", True)]
    assert [(r.paragraph, r.notice, r.family, r.confirmed) for r in found] == want


def test_named_licences_in_unseen_wordings(spark):
    lines = {
        "Made available under the terms of the Eclipse Public License v. 2.0": "eclipse",
        "Available under the Creative Commons Attribution-ShareAlike License": "creative-commons",
        "Our code may be used under the MIT licence.": "mit",
        "Everything here is distributed under the GNU LGPL, version 2.1.": "lgpl",
        "The copyright law was changed under the last government.": "unknown",
        "They needed a licence from the city to open the bar.": "unknown",
    }
    found = licence_notices(spark.createDataFrame([(1, "\n\n".join(lines))], "doc_id long, text string")).collect()
    assert {r.notice: r.family for r in found} == lines


def test_held_out_notices():
    """A model that has not seen a fourth of the wordings and sentences."""
    families = list(TEMPLATES)
    known, weights, bias = licences._fitted(licences.examples(held_out=False), families)
    unseen = licences.examples(held_out=True)
    found = (licences._features(unseen, known) @ weights + bias).argmax(axis=1)
    right = np.array([families.index(family) for family, _ in unseen])
    assert (found == right).mean() > 0.95 and 0.5 <= licences.trained().surest < 0.99


def test_licence_families(spark):
    lines = {
        "Licensed under the Apache License, Version 2.0.": "apache",
        "Released under the MIT License.": "mit",
        "You need a driving license to rent this car.": "unknown",
        "Licensed under CC BY-NC 4.0.": "creative-commons",
    }
    text = "First line.\n" + "\n".join(lines)
    found = licence_notices(spark.createDataFrame([(1, text), (2, None), (3, "nothing")], "doc_id long, text string")).collect()
    assert {r.notice: r.family for r in found} == lines
    assert all(r.confirmed == (r.family != "unknown") for r in found)
