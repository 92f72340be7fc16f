"""Training batches from length buckets with least padding.

Documents become sequences of at most ``longest`` tokens; longer ones are cut
into several. Dynamic programming over the exact histogram of sequence lengths
chooses the bucket lengths that need the fewest padding tokens. Inside each
bucket, sequences in random order fill batches of one token budget.

The histogram has at most ``longest`` rows, whatever the corpus' size. Batches
are numbered without bringing a bucket together: sequences are counted in fixed
shards of each bucket, and a shard starts where the ones before it end.

Every document ends with an end token, so a null or empty text is a sequence of
one token. Repeated rows are separate sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollrate.functions.stage import small_side, stage
from rollrate.llm.columns import quoted
from rollrate.llm.token_files import encoder

SHARDS = 1024


@dataclass(frozen=True)
class Packing:
    """``budget``: tokens of a batch, padding included."""

    longest: int = 2048
    buckets: int = 16
    budget: int = 65_536
    seed: int = 3


def batches(docs: DataFrame, tokenizer: str, packing: Packing = Packing(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per sequence: ``doc_id``, ``first_token`` and ``n_tokens`` (its
    part of the document's tokens), ``bucket`` (padded length), ``batch`` and
    ``slot`` (its place in that batch of the bucket)."""
    texts = docs.select(F.col(quoted(key)).cast("long").alias("doc_id"), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    counted = texts.mapInPandas(_counter(Path(tokenizer).read_text(encoding="utf-8")), "doc_id long, row long, size long")
    cut = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(packing.longest))).alias("first_token")
    sequences = stage(
        counted.select("*", cut).select("doc_id", "row", "first_token", F.least(F.lit(packing.longest), F.col("size") - F.col("first_token")).cast("int").alias("n_tokens")),
        "sequences",
    )
    histogram = {row["n_tokens"]: row["count"] for row in sequences.groupBy("n_tokens").count().collect()}
    lengths = bucket_lengths(histogram, packing.buckets)
    bucket = F.coalesce(*[F.when(F.col("n_tokens") <= n, F.lit(n)) for n in lengths], F.lit(packing.longest))
    place = F.xxhash64("row", "first_token", F.lit(packing.seed))
    placed = sequences.select("doc_id", "first_token", "n_tokens", bucket.alias("bucket"), place.alias("place")).withColumn("shard", F.pmod("place", F.lit(SHARDS)))

    earlier = Window.partitionBy("bucket").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("bucket", "shard").count()
    starts = stage(sizes.select("bucket", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")), "starts")
    within = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("place", "doc_id"))
    number = placed.withColumn("within", within).join(small_side(starts), ["bucket", "shard"]).withColumn("number", F.col("start") + F.col("within") - 1)
    fits = F.greatest(F.lit(1), F.expr(f"{packing.budget} div bucket"))
    return number.select(
        "doc_id", "first_token", "n_tokens", "bucket", F.floor(F.col("number") / fits).alias("batch"), (F.col("number") % fits).cast("int").alias("slot")
    )


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` ascending lengths, the last one the longest present,
    that minimise the padding when each sequence is padded to the next one."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths.tolist()], float)
    n = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    # best[j]: least padding of the lengths up to j, the last bucket being lengths[j]
    best, cuts = lengths * n[1:] - tokens[1:], []
    for _ in range(min(buckets, len(lengths)) - 1):
        before, cut, best = np.concatenate([[0], best[:-1]]), np.zeros(len(lengths), int), best.copy()
        for j, length in enumerate(lengths):
            # the last bucket starts at i and pads lengths i to j
            padding = before[: j + 1] + length * (n[j + 1] - n[: j + 1]) - (tokens[j + 1] - tokens[: j + 1])
            cut[j] = padding.argmin()
            best[j] = padding[cut[j]]
        cuts.append(cut)
    found, end = [], len(lengths) - 1
    for cut in reversed([np.zeros(len(lengths), int), *cuts]):
        found.append(int(lengths[end]))
        end = int(cut[end]) - 1
        if end < 0:
            break
    return found[::-1]


def _counter(model: str):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, row = encoder(model), TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes = [len(encode(text)) // 4 + 1 for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "row": np.arange(row, row + len(batch)), "size": sizes})
            row += len(batch)

    return count
