"""Document quality from supervised subword embeddings.

A word equal to the one before it counts as a repeat mark, which one vector
stands for. A word's vector is the mean of the hashed vectors of the word and of its
character n-grams; a document's vector is the mean of its words' vectors, and a
softmax layer turns it into the probability of label 1. Vectors and layer are
trained together by stochastic gradient descent in numpy on a bounded sample of
labelled documents, in one task of an executor.

The trained model is linear in the features, so scoring needs one number per
feature. A text's features are hashed with numpy from its characters, some
thousands of words at a time. Only a text's own words enter its score, so
repeated rows score the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollrate.functions.stage import stage
from rollrate.llm.columns import packed, quoted, unpacked

BITS = 17
FEATURES = 1 << BITS
REPEAT = 0  # feature of a repeat mark
GRAMS = (3, 4)

# Words hashed at a time, so that memory does not follow the text's length.
AT_ONCE = 50_000

# Odd factors of the n-gram hash by place, and of the word hash.
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_BASE, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Training:
    """``documents`` bounds the labelled sample."""

    documents: int = 4000
    dimensions: int = 8
    epochs: int = 12
    rate: float = 40.0
    seed: int = 7


@dataclass(frozen=True)
class QualityModel:
    scores: np.ndarray
    bias: float

    def probability(self, text: str | None) -> float:
        evidence = self.bias + sum(float((weights * self.scores[features]).sum()) for features, weights in features_of(text))
        return float(0.5 + 0.5 * np.tanh(evidence / 2))


def features_of(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of the text, block by block, each with its weight in the text's
    mean: words weigh the same, and so do the features of one word."""
    words = (text or "").split()
    for start in range(0, len(words), AT_ONCE):
        # The word before the block shows whether its first word repeats it.
        before = min(start, 1)
        features, weights = _hashed(words[start - before : start + AT_ONCE], before)
        yield features, weights / len(words)


def _hashed(words: list[str], before: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and weights of ``words`` without the first ``before`` ones."""
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    gap = letters == 32
    gaps = np.flatnonzero(gap)
    word = np.cumsum(gap) - 1
    place = np.arange(len(letters)) - gaps[word]
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
    hashes = np.add.reduceat(letters * powers[place], gaps)[:-1]
    repeats = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    used = ~repeats
    used[:before] = False

    features, owners = [(hashes * _SPREAD >> np.uint64(64 - BITS)).astype(np.int64)[used]], [np.flatnonzero(used)]
    # A run of letters is an n-gram when no gap lies inside it.
    keep = np.append(used, False)[word]
    for n in GRAMS:
        ends = len(letters) - n + 1
        if ends > 0:
            inside = keep[:ends].copy()
            for k in range(1, n - 1):
                inside &= ~gap[k : ends + k]
            at = np.flatnonzero(inside)
            key = sum((letters[at + k] * _FACTORS[k] for k in range(n)), np.uint32(n))
            features.append((key >> np.uint32(32 - BITS)).astype(np.int64))
            owners.append(word[at])
    owner = np.concatenate(owners)
    marks = int(repeats[before:].sum())
    weights = 1 / np.bincount(owner, minlength=len(words))[owner]
    return np.append(np.concatenate(features), REPEAT), np.append(weights, marks)


def train(docs: DataFrame, labels: DataFrame, training: Training = Training(), key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fits the model on at most ``training.documents`` of the labelled
    documents, chosen by a hash of the id. Null labels, and ids without a
    document, are left out; without any label every document scores 0.5."""
    chosen = (
        labels.select(F.col(quoted(key)).cast("long").alias("id"), F.col(quoted(label)).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id", F.lit(training.seed)), "label")
        .limit(training.documents)
    )
    texts = docs.select(F.col(quoted(key)).cast("long").alias("id"), F.col(quoted(text)).cast("string").alias("text"))
    found = texts.join(F.broadcast(stage(chosen, "labels")), "id").mapInPandas(_counted, "id long, label int, features array<int>, weights array<float>")
    # The sample is bounded, so one task can learn from it; the driver receives the model alone.
    learned = found.repartition(1).sortWithinPartitions("id", "label").mapInPandas(_learner(training), "scores array<double>, bias double").first()
    return QualityModel(np.array(learned["scores"]), learned["bias"]) if learned else fitted([], training)


def _learner(training: Training) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = fitted([example for batch in batches for example in zip(batch["label"], batch["features"], batch["weights"], strict=True)], training)
        yield pd.DataFrame({"scores": [model.scores], "bias": [model.bias]})

    return learn


def fitted(examples: list[tuple[int, np.ndarray, np.ndarray]], training: Training) -> QualityModel:
    """Gradient descent over (label, features, weights) examples."""
    random = np.random.default_rng(training.seed)
    vectors = random.uniform(-0.5, 0.5, (FEATURES, training.dimensions)) / training.dimensions
    layer, bias = np.zeros((training.dimensions, 2)), np.zeros(2)
    steps = training.epochs * len(examples)
    for step, k in enumerate(np.concatenate([random.permutation(len(examples)) for _ in range(training.epochs)]) if examples else []):
        label, features, weights = examples[k]
        rate = 1 - step / steps
        mean = np.einsum("i,ij", weights, vectors[features])  # unlike a matrix product, on one thread
        logits = mean @ layer + bias
        share = np.exp(logits - logits.max())
        error = share / share.sum()
        error[label] -= 1
        vectors[features] -= training.rate * rate * np.outer(weights, layer @ error)
        layer -= 0.5 * rate * np.outer(mean, error)
        bias -= 0.1 * rate * error
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def scored(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1 of the whole text.
    Null and empty texts get the score of a text without evidence."""
    rows = packed(docs, text=F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")))
    return unpacked(rows.withColumn("score", _scorer(model)("text")), "score")


def is_held_out(key: Column) -> Column:
    """A fixed fifth of all ids, never learned from."""
    return F.crc32(key.cast("string")) % 5 == 0


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, label, text in zip(batch["id"], batch["label"], batch["text"], strict=True):
            weights = np.zeros(FEATURES)
            for features, shares in features_of(text):
                weights += np.bincount(features, shares, FEATURES)
            found = np.flatnonzero(weights)
            rows.append((key, label, found.astype(np.int32), weights[found].astype(np.float32)))
        yield pd.DataFrame(rows, columns=["id", "label", "features", "weights"])


def _scorer(model: QualityModel) -> Callable[[str], Column]:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.probability).astype(float)

    return score
