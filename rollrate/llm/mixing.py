"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target number of characters over the number
it has. Every document is then repeated a Poisson-distributed number of times
with that mean: the inverse of the distribution at a uniform number that a hash
of the document gives. So the mixture needs no state, a retried task repeats
the same documents, and the copies are shuffled globally by another hash.

Documents without a source form a source of their own. An empty or null text
counts as one character. Exactly repeated rows are repeated equally often.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollrate.functions.stage import stage
from rollrate.llm.columns import packed, quoted, unpacked

# Most numbers that all sources' distributions may hold together to be sent to
# every executor (32 MB); more are joined by source.
BROADCAST_STEPS = 4_000_000


def mixed(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.7,
    epochs: float = 1.0,
    seed: int = 11,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """``docs`` repeated to the target mixture, with ``copy`` (1, 2, ...).

    ``weights`` gives each source's share; sources without one get none. By
    default a source's share is its size to the power ``exponent``, which lifts
    small sources. The result has ``epochs`` times the characters of ``docs``
    on average. An empty table, or weights of no source present, give no rows."""
    rows = packed(
        docs,
        source=F.col(quoted(source)).cast("string"),
        size=F.greatest(F.length(F.col(quoted(text)).cast("string")), F.lit(1)),
        hash=F.xxhash64(F.col(quoted(key)), F.col(quoted(text)), F.lit(seed)),
    )
    sizes = stage(rows.groupBy("source").agg(F.sum("size").cast("double").alias("size")), "sources")
    if weights is None:
        weight = F.pow("size", F.lit(exponent))
    else:
        named = [F.when(F.col("source") == name, F.lit(float(share))) for name, share in weights.items()]
        weight = F.coalesce(*named, F.lit(0.0))
    total = sizes.agg(F.sum("size").alias("size"), F.sum(weight).alias("weight")).first()
    if not total["weight"]:
        return unpacked(rows.limit(0).withColumn("copy", F.lit(1)), "copy")
    rate = F.lit(epochs * total["size"] / total["weight"]) * weight / F.col("size")
    steps = stage(sizes.select(F.col("source").alias("of"), poisson_steps(rate).alias("steps")), "rates")
    if steps.agg(F.sum(F.size("steps"))).first()[0] <= BROADCAST_STEPS:
        steps = F.broadcast(steps)

    uniform = F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53))
    counted = rows.join(steps, F.col("source").eqNullSafe(F.col("of"))).withColumn("at", uniform)
    times = F.size(F.filter("steps", lambda step: step <= F.col("at")))
    copies = counted.select("row", "hash", F.explode(F.when(times > 0, F.sequence(F.lit(1), times))).alias("copy"))
    place = copies.select("row", "copy", F.xxhash64("hash", "copy").alias("place"))
    return unpacked(place.repartition("place").sortWithinPartitions("place"), "copy")


def poisson_steps(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, ... as an array. It ends where
    the rest is below the spacing of the uniform numbers, so no count is cut."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 40).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))

    def longer(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.log(rate / k)
        return F.struct(log.alias("log"), F.concat(so_far["steps"], F.array(F.element_at(so_far["steps"], -1) + F.exp(log))).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, longer, lambda done: done["steps"])).otherwise(F.array(F.lit(1.0)))
