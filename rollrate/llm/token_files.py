"""Token ids of documents in ORC files, in ascending id order.

The table is range-partitioned and sorted by document id, so every file holds
one range of ids and every stripe a sub-range. ORC stores the ids with integer
run-length encoding and keeps row indexes and a Bloom filter on ``doc_id``: a
reader that looks for some documents skips files, stripes and row groups, and
large scans split by stripe. Beside its tokens a row has its position in its
own file; positions in the whole corpus follow from the files' totals, so
nothing is counted through one task and no text is encoded twice.

Null texts count as empty; an empty text holds only the end id. Rows without an
id come first. Repeated ids are kept, ordered by text.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rollrate.functions.stage import small_side, stage
from rollrate.llm.columns import quoted

STORED = "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"
ORC = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

# Encoded words that one task remembers (some 100 MB).
REMEMBERED = 500_000

_PIECE = re.compile(r"\s*\S+|\s+")
# A word of Latin letters, perhaps after a line end and before marks: each is a unit of the byte-level split.
_LATIN = r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+"
_WORD = re.compile(rf"(\n?)( ?{_LATIN})([.,;:!?)#*$%&|]*)")
_BARE = re.compile(_LATIN)
_MARKS = ".,;:!?)#*$%&|"
# White space for Python but not for the tokenizer's split pattern.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WIDE_GAP = re.compile(r" \s")


class _Remembered(dict):
    """Looks a key up, and works its value out the first time. When half of the
    room is full, its words become the older half; those met again return, so
    frequent words stay."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make, self.older = make, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value = self.older.get(key) or self.make(key)
        return value


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text with the tokenizer file ``tokenizer``, appends
    ``end_id`` to each, and writes the rows to the new folder ``path``."""
    rows = docs.select(F.col(quoted(key)).cast("long").alias("doc_id"), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.mapInPandas(_writer(Path(tokenizer).read_text(encoding="utf-8"), end_id), STORED)
    encoded.write.options(**ORC).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``tokens``. A filter on ``doc_id`` reaches the files' indexes."""
    stored = spark.read.schema(STORED).orc(path)
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(totals.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")), "starts")
    return stored.join(small_side(starts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replaces ``tokens`` by ``ids_crc32``, the unsigned CRC-32 of the ids as
    little-endian unsigned 32-bit integers."""
    return tokens.mapInPandas(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _checksums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sums = [zlib.crc32(np.asarray(ids, "<i4").tobytes()) for ids in batch["tokens"]]
        yield batch.drop(columns="tokens").assign(ids_crc32=np.array(sums, np.int64))


def _writer(model: str, end_id: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, at = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<i4").tobytes()
        encode = encoder(model)
        for batch in batches:
            tokens = [np.frombuffer(encode(text) + end, "<i4") for text in batch["text"]]
            sizes = np.array([len(ids) for ids in tokens], np.int64)
            ends = at + np.cumsum(sizes)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "part": part, "part_start": ends - sizes, "n_tokens": sizes, "tokens": tokens})
            at = int(ends[-1]) if len(ends) else at

    return write


@cache
def encoder(model: str) -> Callable[[str], bytes]:
    """Encodes a text to little-endian 32-bit ids, word by word.

    The byte-level split pattern never joins a word with what follows the white
    space after it, so a word with the white space before it has the same ids
    alone as in its text, and repeated words are looked up. Plain words go
    straight to the merge model, which skips most of an encoding's cost. Where
    no space has more white space after it, a text is simply cut at its spaces,
    which gives the same cuts faster. A text
    with control characters that Python alone takes for white space, or with a
    special token, is encoded whole, as are all texts for other kinds of
    tokenizers."""
    tokenizer = Tokenizer.from_str(model)
    split = tokenizer.pre_tokenizer
    by_word = isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space and tokenizer.normalizer is None
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    unusual = [*_SEPARATORS, *special]
    merges, letters = tokenizer.model, byte_letters()
    space = " ".translate(letters)

    def ids(text: str) -> bytes:
        return array("i", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    @lru_cache(1000)
    def unit(marks: str) -> bytes:
        return ids(marks)

    def piece_ids(piece: str) -> bytes:
        plain = _WORD.fullmatch(piece)
        if not plain:
            return ids(piece)
        line, word, marks = plain.groups()
        return unit(line) + word_ids(word) + unit(marks)

    def word_ids(word: str) -> bytes:
        spelled = word.replace(" ", space) if word.isascii() else word.encode().decode("latin-1").translate(letters)
        return array("i", [token.id for token in merges.tokenize(spelled)]).tobytes()

    def after_space_ids(word: str) -> bytes:
        bare = word.rstrip(_MARKS)
        if _BARE.fullmatch(bare):
            return after_space[bare] + unit(word[len(bare) :]) if len(bare) < len(word) else word_ids(f" {word}")
        return b"".join(map(piece_ids, _PIECE.findall(f" {word}")))

    pieces = _Remembered(piece_ids)
    after_space = _Remembered(after_space_ids)

    def encode(text: str) -> bytes:
        if not by_word or any(map(text.__contains__, unusual)):
            return ids(text)
        if _WIDE_GAP.search(text):
            return b"".join(map(pieces.__getitem__, _PIECE.findall(text)))
        first, *words = text.split(" ")
        return b"".join([*map(piece_ids, _PIECE.findall(first)), *map(after_space.__getitem__, words)])

    return encode


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {byte: byte for byte in range(0x100)} | {byte: 0x100 + k for k, byte in enumerate(hidden)}
