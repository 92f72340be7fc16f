"""The language model against plain counts, and against held-out made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rollrate.llm import language_model as module
from rollrate.llm.language_model import CLASSES, OWN, Reader, Training, fitted, scored, word_counts

DOCS = "doc_id long, text string, n string"
VOWELS = {"one": "ae", "two": "ou"}


def sentence(pick, language):
    return " ".join("".join(pick.choice(c) for c in ("bdk", VOWELS[language], "lmn", VOWELS[language])) for _ in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(1)
    rows = [(k, sentence(pick, "one" if k % 2 else "two"), "clash") for k in range(800)]
    rows += [(800, None, None), (801, "", None), (802, " \n", None), (None, "BALA Éa éa x\x1cy", None), (1, rows[1][1], None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def learned(docs):
    training = docs.where("doc_id % 5 <> 1 or doc_id is null")
    counts = word_counts(training).persist()
    return training, counts, fitted(training, counts, Training(batch=256))


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), ""]


@pytest.mark.parametrize("frequent", [0, 100_000])
def test_counts_and_base_scores(docs, learned, monkeypatch, frequent):
    monkeypatch.setattr(module, "FREQUENT", frequent)
    training, counts, model = learned
    if not frequent:
        model = fitted(training, counts, Training(rounds=0))
        assert model.words == []
    want = Counter(t for r in training.collect() for t in tokens(r.text))
    total, distinct = sum(want.values()), len(want)
    assert (model.tokens, model.distinct) == (total, distinct)
    found = sorted(scored(docs, model, counts).collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    for row, doc in zip(found, sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)), strict=True):
        words = tokens(doc.text)
        base = sum(math.log10((want[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (row.doc_id, row.n_tokens, row.n_known) == (doc.doc_id, len(words), sum(want[w] > 0 for w in words))
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_chances_add_up_to_one(learned):
    last, earlier, normal = Reader(learned[2]).tables()
    for a, b in [(0, 0), (3, CLASSES), (CLASSES, CLASSES), (OWN + 1, 7)]:
        assert np.exp(last[a] + earlier[b] - normal[a, b]).sum() == pytest.approx(1, abs=1e-3)


def test_context_helps_on_texts_not_learned_from(docs, learned):
    found = scored(docs.where("doc_id % 5 = 1 and length(text) > 9"), learned[2], learned[1]).toPandas()
    # Either of the two languages has half of the words: up to log10(2) a token.
    gain = (found.score - found.base_score).sum() / found.n_tokens.sum()
    assert gain > 0.2


def test_long_texts_pass_in_pieces(monkeypatch):
    monkeypatch.setattr(module, "_PIECE", re.compile(rb"(?s).{1,20}\S*"))
    monkeypatch.setattr(module, "AT_ONCE", 7)
    texts = [b"a b  c " * 20, b"", b"long" * 30]
    cut = list(module.blocks(texts))
    for number, text in enumerate(texts):
        words = [words[k] for words, places, numbers in cut for k, n in zip(places, numbers, strict=True) if n == number]
        assert words == [*text.split(), module.END]
        before = [words[k - 1] for words, places, numbers in cut for k, n in zip(places, numbers, strict=True) if n == number]
        assert before == [module.BEGIN, *text.split()]


def test_no_rows(docs, learned):
    assert scored(docs.limit(0), learned[2], learned[1]).count() == 0


def test_nothing_to_learn_from(docs):
    none = docs.limit(0)
    counts = word_counts(none)
    found = scored(docs.limit(3), fitted(none, counts), counts).collect()
    assert [r.base_score for r in found] == [0, 0, 0] and all(r.n_known == 0 for r in found)
