"""Log-probabilities of whole texts under a log-bilinear neural language model.

The model predicts each token's class from the two before it. Frequent words are
classes of their own; all others share classes by their last two bytes, inside
which a word's chance is its smoothed share of the class. So every word has a
proper probability, a word never seen too. Two context tables and an output
table of vectors, with a bias for each class, are all parameters: a class'
score is the inner product of its vector with the sum of the context's vectors.

Words are counted over all training documents. Training too reads each of them
once: in every round the tasks take their share of the documents, continue from
the common parameters by noise-contrastive estimation in numpy, and the results
are averaged by tokens. For scoring, one matrix product gives the normalisers of
all pairs of context classes, so a token costs a few look-ups.

The frequent words that tasks hold are bounded; the counts of all others are
joined by word. Texts are lower-cased in A-Z and split at ASCII white space; each
ends with an end token. Null and empty texts hold that token alone. Long texts
pass in pieces, with their context carried over. Repeated rows are scored, and
learned from, each for itself.
"""

from __future__ import annotations

import math
import pickle
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollrate.functions.stage import stage
from rollrate.llm.columns import quoted

ENDINGS = 64
OWN = 960  # words with a class of their own
CLASSES = OWN + ENDINGS

END, BEGIN = b"", b"\n"  # neither can be a word

# Most words that every task holds, with their counts (some 20 MB).
FREQUENT = 200_000

# Distinct words a task counts before it passes them on, and tokens it works on at once.
COUNTED, AT_ONCE = 500_000, 100_000

_PIECE = re.compile(rb"(?s).{1,1000000}\S*")


@dataclass(frozen=True)
class Training:
    dimensions: int = 16
    noise: int = 64  # samples for each batch
    batch: int = 1024
    rate: float = 0.1
    rounds: int = 2
    seed: int = 5


@dataclass(frozen=True)
class LanguageModel:
    """``words`` are the frequent ones, most frequent first, with their
    ``counts``. ``tokens`` and ``distinct`` describe the training documents;
    ``class_tokens`` and ``class_words`` each class. The vectors and biases are in
    ``first``, ``second`` (of the last token and the one before) and ``outputs``."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int
    class_tokens: np.ndarray
    class_words: np.ndarray
    first: np.ndarray
    second: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


# -- words ----------------------------------------------------------------


def blocks(texts: Iterator[bytes]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Tokens of many texts, with the places to score and the number of each
    such token's text. Two tokens of context precede a text's tokens."""
    words, starts, numbers = [], [], []
    for number, text in enumerate(texts):
        lowered = text.lower()  # of bytes: A-Z alone
        pieces = [m.span() for m in _PIECE.finditer(lowered)] or [(0, 0)]
        before = [BEGIN, BEGIN]
        for start, end in pieces:
            starts.append(len(words))
            numbers.append(number)
            words += before
            words += lowered[start:end].split()
            if end == len(lowered):
                words.append(END)
            before = words[-2:]
            if len(words) > AT_ONCE:
                yield _block(words, starts, numbers)
                words, starts, numbers = [], [], []
    if words:
        yield _block(words, starts, numbers)


def _block(words: list[bytes], starts: list[int], numbers: list[int]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    begins = np.array(starts)
    scored = np.ones(len(words), bool)
    scored[begins] = scored[begins + 1] = False
    places = np.flatnonzero(scored)
    return words, places, np.repeat(numbers, np.diff([*starts, len(words)]))[places]


def ending(word: bytes) -> int:
    return OWN + zlib.crc32(word[-2:]) % ENDINGS


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` over all of ``docs``, end tokens included."""
    return _texts(docs, text).mapInPandas(_counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            for piece in _PIECE.findall(text):
                counts.update(piece.lower().split())
            counts[END] += 1
            if len(counts) > COUNTED:
                yield _word_frame(counts)
                counts.clear()
    yield _word_frame(counts)


def _word_frame(counts: Counter[bytes]) -> pd.DataFrame:
    return pd.DataFrame({"word": list(counts.keys()), "n": np.fromiter(counts.values(), np.int64, len(counts))})


# -- training -------------------------------------------------------------


def fitted(docs: DataFrame, counts: DataFrame, training: Training = Training(), text: str = "text") -> LanguageModel:
    """Learns from every row of ``docs``, whose words ``counts`` holds."""
    texts = _texts(docs, text)
    model = _unigrams(counts, training)
    for turn in range(training.rounds):
        share = texts.where(F.pmod(F.xxhash64("text", F.lit(training.seed)), F.lit(training.rounds)) == turn)
        learned = share.mapInPandas(_learner(pickle.dumps(model), training), "tokens long, place int, value double")
        means = learned.groupBy("place").agg((F.sum(F.col("tokens") * F.col("value")) / F.sum("tokens")).alias("value")).toPandas()
        if len(means):
            model = _with_values(model, means.sort_values("place")["value"].to_numpy(np.float32))
    return model


def level() -> Column:
    """Counts by powers of the sixteenth root of two: some hundred values."""
    return F.floor(F.log2("n") * 16)


def frequent_words(counts: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """The most frequent words, down to a level of counts at which at most
    ``FREQUENT`` words are left."""
    sizes = {row["level"]: row["count"] for row in counts.groupBy(level().alias("level")).count().collect()}
    lowest, total = math.inf, 0
    for at in sorted(sizes, reverse=True):
        total += sizes[at]
        if total > FREQUENT:
            break
        lowest = at
    found = counts.where(level() >= F.lit(float(lowest))).toPandas() if sizes else pd.DataFrame({"word": [], "n": []})
    rows = sorted(zip(found["n"].tolist(), map(bytes, found["word"]), strict=True), key=lambda row: (-row[0], row[1]))
    return [word for _, word in rows], np.array([n for n, _ in rows], np.int64)


def _unigrams(counts: DataFrame, training: Training) -> LanguageModel:
    """A model that knows each class' share, but no context yet."""
    words, frequencies = frequent_words(counts)
    tokens, types = np.zeros(CLASSES), np.zeros(CLASSES)
    shared = F.lit(OWN) + F.crc32(F.expr("substring(word, -2, 2)")) % ENDINGS
    for row in counts.groupBy(shared.alias("class")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        tokens[row["class"]], types[row["class"]] = row["n"], row["words"]
    total, distinct = int(tokens.sum()), int(types.sum())
    for k, word in enumerate(words[:OWN]):
        tokens[k], types[k] = frequencies[k], 1
        tokens[ending(word)] -= frequencies[k]
        types[ending(word)] -= 1
    random = np.random.default_rng(training.seed)
    tables = [random.normal(0, 0.1, (size, training.dimensions)).astype(np.float32) for size in (CLASSES + 1, CLASSES + 1, CLASSES)]
    share = np.log((tokens + 0.5) / (tokens + 0.5).sum())
    return LanguageModel(words, frequencies, total, distinct, tokens, types, *tables, share.astype(np.float32))


def _with_values(model: LanguageModel, values: np.ndarray) -> LanguageModel:
    parts = {"first": model.first, "second": model.second, "outputs": model.outputs, "bias": model.bias}
    cuts = np.split(values, np.cumsum([p.size for p in parts.values()])[:-1])
    return replace(model, **{name: cut.reshape(part.shape) for (name, part), cut in zip(parts.items(), cuts, strict=True)})


def _learner(payload: bytes, training: Training) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _reader(payload)
        learning, tokens = Learning(reader.model, training, TaskContext.get().partitionId()), 0
        for batch in batches:
            for words, places, _ in blocks(batch["text"]):
                classes = reader.classes(words)[0]
                learning.take(classes[places - 1], classes[places - 2], classes[places])
                tokens += len(places)
        if tokens:
            values = np.concatenate([part.ravel() for part in learning.parts])
            yield pd.DataFrame({"tokens": tokens, "place": np.arange(len(values), dtype=np.int32), "value": values.astype(float)})

    return learn


class Learning:
    """Noise-contrastive estimation with step sizes by past gradients. All
    targets of a batch are told from the same noise samples, so that the work is
    one matrix product."""

    def __init__(self, model: LanguageModel, training: Training, task: int):
        self.parts = [part.copy() for part in (model.first, model.second, model.outputs, model.bias)]
        self.squares = [np.full_like(part, 1e-3) for part in self.parts]
        self.training = training
        self.random = np.random.default_rng([training.seed, task])
        noise = model.class_tokens + 0.5
        self.noise = noise / noise.sum()
        self.offset = np.log(self.noise * training.noise).astype(np.float32)

    def take(self, last: np.ndarray, earlier: np.ndarray, target: np.ndarray) -> None:
        order = self.random.permutation(len(target))
        for start in range(0, len(order), self.training.batch):
            chosen = order[start : start + self.training.batch]
            self.step(last[chosen], earlier[chosen], target[chosen])

    def step(self, last: np.ndarray, earlier: np.ndarray, target: np.ndarray) -> None:
        first, second, outputs, bias = self.parts
        noise = self.random.choice(CLASSES, self.training.noise, p=self.noise)
        context, wanted, unwanted = first[last] + second[earlier], outputs[target], outputs[noise]
        true = np.einsum("ij,ij->i", context, wanted) + bias[target] - self.offset[target]
        false = context @ unwanted.T + (bias[noise] - self.offset[noise])
        missed, fooled = _logistic(-true) / len(target), -_logistic(false) / len(target)

        pull = missed[:, None] * wanted + fooled @ unwanted
        vectors = _summed(target, missed[:, None] * context, CLASSES)
        np.add.at(vectors, noise, fooled.T @ context)
        biases = np.bincount(target, missed, CLASSES) + np.bincount(noise, fooled.sum(axis=0), CLASSES)
        gradients = [_summed(last, pull, CLASSES + 1), _summed(earlier, pull, CLASSES + 1), vectors, biases.astype(np.float32)]
        for part, squares, gradient in zip(self.parts, self.squares, gradients, strict=True):
            gradient *= len(target) ** 0.5
            squares += gradient * gradient
            part += self.training.rate * gradient / np.sqrt(squares)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _summed(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows by index."""
    width = rows.shape[1]
    cells = (index[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, rows.ravel(), size * width).reshape(size, width).astype(np.float32)


# -- scoring --------------------------------------------------------------


class Reader:
    """Looks tokens up in a model: class, and decimal logarithm of the count
    plus one half."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.index = {word: k for k, word in enumerate(model.words)} | {BEGIN: len(model.words)}
        own = [k if k < OWN else ending(word) for k, word in enumerate(model.words)]
        self.class_of = np.array([*own, CLASSES, 0])
        self.log_count = np.append(np.log10(model.counts + 0.5), [0.0, 0.0])

    def classes(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Classes and places of the words in ``model.words``; -1 and, as third
        result, their places for words that are not there."""
        found = np.fromiter(map(self.index.get, words, _minus_one()), np.int64, len(words))
        classes, rare = self.class_of[found], np.flatnonzero(found < 0)
        classes[rare] = [ending(words[k]) for k in rare.tolist()]
        return classes, found, rare

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each class after each last and earlier token, and the
        logarithm of what they add up to after each pair."""
        if not hasattr(self, "_tables"):
            last = self.model.first @ self.model.outputs.T
            earlier = self.model.second @ self.model.outputs.T + self.model.bias
            highest, top = last.max(axis=1), earlier.max(axis=1)
            sums = np.exp(last - highest[:, None]) @ np.exp(earlier - top[:, None]).T
            self._tables = last, earlier, np.log(sums) + highest[:, None] + top
        return self._tables


def _minus_one() -> Iterator[int]:
    while True:
        yield -1


@lru_cache(1)
def _reader(payload: bytes) -> Reader:
    return Reader(pickle.loads(payload))


def scored(docs: DataFrame, model: LanguageModel, counts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``n_tokens``, ``n_known`` (seen in training),
    ``base_score`` (of smoothed word shares alone) and ``score``, the model's
    decimal log-probability of the text. ``counts`` are those of the training."""
    parts = _texts(docs, text, F.col(quoted(key)).alias("key")).mapInPandas(
        _scorer(pickle.dumps(model)), f"row long, key {docs.schema[key].dataType.simpleString()}, {SUMS}, words array<binary>, times array<long>"
    )
    parts = stage(parts, "scores")
    rare = parts.select("row", F.inline(F.arrays_zip("words", "times"))).withColumnRenamed("words", "word")
    # Words below the frequent ones' level, and those never seen in training.
    found = rare.join(counts, "word", "left")
    weight = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    known = F.when(F.col("n") > 0, F.col("times")).otherwise(0)
    others = found.select("row", F.lit(0).cast("long").alias("n_tokens"), known.alias("n_known"), weight.alias("base_score"), weight.alias("score"))
    sums = parts.select("row", *NAMES, "key", F.lit(True).alias("own")).unionByName(others, allowMissingColumns=True).groupBy("row")
    total = math.log10(model.tokens + 0.5 * (model.distinct + 1))
    return sums.agg(F.max_by("key", F.coalesce("own", F.lit(False))).alias("key"), *[F.sum(n).alias(n) for n in NAMES]).select(
        F.col("key").alias(key), "n_tokens", "n_known", (F.col("base_score") - F.col("n_tokens") * total).alias("base_score"), "score"
    )


NAMES = ("n_tokens", "n_known", "base_score", "score")
SUMS = "n_tokens long, n_known long, base_score double, score double"


def _scorer(payload: bytes) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, row = _reader(payload), TaskContext.get().partitionId() << 40
        for batch in batches:
            for words, places, numbers in blocks(batch["text"]):
                yield _scores(reader, words, places, numbers, batch["key"], row)
            row += len(batch)

    return score


def _scores(reader: Reader, words: list[bytes], places: np.ndarray, numbers: np.ndarray, keys: pd.Series, row: int) -> pd.DataFrame:
    classes, found, rare = reader.classes(words)
    last, earlier, normal = reader.tables()
    target, a, b = classes[places], classes[places - 1], classes[places - 2]
    chance = (last[a, target] + earlier[b, target] - normal[a, b]).astype(float) / math.log(10)
    count = reader.log_count[found[places]]
    model = reader.model
    whole = np.log10(model.class_tokens + 0.5 * (model.class_words + 1))
    chance += np.where(target >= OWN, count - whole[target], 0)

    texts, at = np.unique(numbers, return_inverse=True)
    sums = [np.bincount(at, weights, len(texts)) for weights in (None, found[places] >= 0, count, chance)]
    others: list[Counter[bytes]] = [Counter() for _ in texts]
    owner = np.full(len(words), -1)
    owner[places] = at
    for place, text in zip(rare.tolist(), owner[rare].tolist(), strict=True):
        if text >= 0:
            others[text][words[place]] += 1
    return pd.DataFrame(
        {
            "row": row + texts,
            "key": keys.iloc[texts].to_numpy(),
            "n_tokens": sums[0],
            "n_known": sums[1].astype(np.int64),
            "base_score": sums[2],
            "score": sums[3],
            "words": [list(c) for c in others],
            "times": [list(c.values()) for c in others],
        }
    )


def _texts(docs: DataFrame, text: str, *others: Column) -> DataFrame:
    return docs.select(*others, F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).cast("binary").alias("text"))
