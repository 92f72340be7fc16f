"""Near-duplicate documents by banded MinHash, odd sketches and full sets.

Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their
sets of word shingles; a group is a connected component of links.

1. One pass over the texts writes, per document, the set's digest, its MinHash
   band keys and its odd sketch, some 500 bytes whatever the text's length.
   Documents with equal sets are one class from here on.
2. Classes that share a band key are candidates. A document of a large group
   is compared with one chosen centre of a shared band at a time, not with the
   whole group; what is confirmed merges, and the next round's centres differ.
3. Once a round confirms few of its pairs, the classes that still share a band
   across different components are compared with each other, so no link between
   components is left out. In a large group of edited copies most of these pairs
   fall short by a little, so these classes get a finer sketch first.

Odd sketches turn away unlikely pairs before any text is read. The links are
then confirmed on the full sets, read from the documents again. At similarity
0.8 the bands miss a pair with a chance of about 1e-7, and the sketch with less.

Null and empty texts have an empty set and are never linked. Repeated rows of
one id count as one document that holds all their sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollrate.functions.stage import small_side, stage
from rollrate.llm import shingles as sh
from rollrate.llm.columns import packed, quoted, unpacked
from rollrate.llm.components import connected_components

# Stars are drawn again while at least this share of a round's pairs is linked.
WORTH = 0.25

# A pair is turned away when its sketches estimate a similarity this far below
# the threshold: over four standard deviations of the estimate.
MARGINS = {sh.COARSE: 0.2, sh.FINE: 0.045}

# Shingles of the texts that one task keeps parsed while it compares pairs.
PARSED = 4_000_000

SKETCHED = "id long, n_shingles long, digest string, bands array<long>, sketch array<long>"


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per distinct id of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id reachable over links, itself included)
    and ``kept`` (whether it is that id). Rows without an id are left out. An
    empty table gives an empty result."""
    texts = docs.select(F.col(quoted(key)).cast("long").alias("id"), F.col(quoted(text)).cast("string").alias("text")).where(
        F.col("id").isNotNull()
    )
    sketched = stage(texts.mapInPandas(_sketcher(width), SKETCHED), "sketches")
    classes = stage(sketched.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")), "classes")
    copies = sketched.join(classes.where("n > 1"), "digest").select(F.col("id").alias("a"), F.col("first").alias("b"))
    links = _links(texts, sketched, classes, width, percent)
    component = connected_components(links.unionByName(copies), "a", "b").withColumnRenamed("node", "doc_id")
    return (
        sketched.groupBy(F.col("id").alias("doc_id"))
        .agg(F.max("n_shingles").alias("n_shingles"))
        .join(component, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those whose document is not the smallest
    id of its group. Of repeated rows with one id, one stays: the one whose
    text is smallest. Rows without an id are kept."""
    found = near_duplicates(docs, width, percent, key, text)
    dropped = small_side(stage(found.where(~F.col("kept")).select("doc_id"), "dropped"))
    rows = packed(docs, id=F.col(quoted(key)).cast("long"), words=F.col(quoted(text)).cast("string"))
    rows = rows.join(dropped.withColumnRenamed("doc_id", "id"), "id", "left_anti")
    repeated = stage(docs.groupBy(F.col(quoted(key)).cast("long").alias("id")).count().where("count > 1 and id is not null").select("id"), "repeated")
    if repeated.isEmpty():
        return unpacked(rows)
    repeated = small_side(repeated)
    one = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.min_by("row", F.struct(F.col("words").isNull(), "words")).alias("row"))
    return unpacked(rows.join(repeated, "id", "left_anti").select("row").unionByName(one.select("row")))


def _links(texts: DataFrame, sketched: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) between classes: enough of them to connect every
    two classes that any chain of links connects."""
    firsts = sketched.join(classes.select("digest", F.col("first").alias("id")), ["digest", "id"], "left_semi")
    banded = firsts.select("id", F.explode("bands").alias("band"))
    shared = stage(banded.groupBy("band").count().where("count > 1").select("band"), "shared")
    members = stage(banded.join(shared, "band").distinct(), "members")
    sketches = firsts.select("id", "n_shingles", "sketch", "bands")

    links = stage(members.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0), "confirmed")
    labelled = members.withColumn("component", F.col("id"))
    for turn in count():
        pairs = stage(_likely(_stars(labelled, turn), sketches, percent), "pairs")
        found = _confirmed(pairs, texts, width, percent)
        links = links.unionByName(found)
        labelled = stage(_labelled(members, links), "labelled")
        if found.count() <= WORTH * pairs.count():
            break
    rest = stage(_across(labelled, sketches, _finer(labelled, texts, width), percent), "pairs")
    return links.unionByName(_confirmed(rest, texts, width, percent))


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """The bands that still hold more than one component, with labels."""
    component = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    labelled = stage(
        members.join(component, "id", "left").withColumn("component", F.coalesce("component", "id")), "labelled"
    )
    return labelled.join(stage(_open_bands(labelled), "open"), "band")


def _open_bands(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")


def _stars(labelled: DataFrame, turn: int) -> DataFrame:
    """For each class one centre of another component: the one that it shares
    most bands with among its bands' centres, which change every turn."""
    order = F.col("id") if turn == 0 else F.xxhash64("id", F.lit(turn))
    centres = stage(
        labelled.groupBy("band").agg(F.min(F.struct(order.alias("order"), "id", "component")).alias("centre"))
        .select("band", F.col("centre.id").alias("centre"), F.col("centre.component").alias("other")),
        "centres",
    )
    met = labelled.join(centres, "band").where(F.col("component") != F.col("other"))
    return (
        met.groupBy("id", "centre").count()
        .groupBy("id").agg(F.max(F.struct("count", (-F.col("centre")).alias("low"))).alias("best"))
        .select(F.col("id").alias("a"), (-F.col("best.low")).alias("b"))
    )


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs that sizes and odd sketches leave possible."""
    a = sketches.select(F.col("id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("sketch").alias("s_a"))
    b = sketches.select(F.col("id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("sketch").alias("s_b"))
    return pairs.join(a, "a").join(b, "b").where(_possible(percent)).select("a", "b")


def _finer(labelled: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    wanted = small_side(stage(labelled.select("id").distinct(), "wanted"))
    return texts.join(wanted, "id", "left_semi").mapInPandas(_fine_sketcher(width), "id long, fine array<long>")


def _across(labelled: DataFrame, sketches: DataFrame, finer: DataFrame, percent: int) -> DataFrame:
    """All possible pairs of classes that share a band but no component. A pair
    comes from the first band that it shares."""
    # An id with several texts meets the sketches of all; a band belongs to those that have it.
    own = labelled.join(sketches, "id").where(F.array_contains("bands", F.col("band")))
    earlier = F.expr("slice(bands, 1, array_position(bands, band) - 1)").alias("earlier")
    full = stage(own.join(finer, "id").select("id", "band", "component", "n_shingles", "sketch", "fine", earlier), "sides")
    a = full.select(F.col("band").alias("band_a"), F.col("id").alias("a"), F.col("component").alias("c_a"), F.col("n_shingles").alias("n_a"), F.col("sketch").alias("s_a"), F.col("fine").alias("f_a"), F.col("earlier").alias("e_a"))
    b = full.select(F.col("band").alias("band_b"), F.col("id").alias("b"), F.col("component").alias("c_b"), F.col("n_shingles").alias("n_b"), F.col("sketch").alias("s_b"), F.col("fine").alias("f_b"), F.col("earlier").alias("e_b"))
    possible = _possible(percent) & (_differing("f_a", "f_b") <= _most(percent, sh.FINE))
    return a.join(
        b, (F.col("band_a") == F.col("band_b")) & (F.col("c_a") < F.col("c_b")) & possible & ~F.arrays_overlap("e_a", "e_b")
    ).select("a", "b")


def _possible(percent: int) -> Column:
    """Whether the smaller set is large enough and the sketches are near."""
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    differing = reduce(add, [F.bit_count(F.col("s_a")[k].bitwiseXOR(F.col("s_b")[k])) for k in range(sh.COARSE[1] // 64)])
    return sizes & (differing <= _most(percent, sh.COARSE))


def _differing(a: str, b: str) -> Column:
    """Bits that differ. As array functions the condition stays short enough
    for the JVM to compile."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), add)


def _most(percent: int, kind: tuple[int, int]) -> Column:
    return F.lit(int(sh.most_differing_bits(percent / 100 - MARGINS[kind], *kind)))


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    ends = pairs.select(F.col("a").alias("id")).distinct().unionByName(pairs.select(F.col("b").alias("id")).distinct())
    wanted = stage(ends.distinct(), "wanted")
    known = stage(texts.join(small_side(wanted), "id", "left_semi"), "texts")
    both = pairs.join(known.select(F.col("id").alias("a"), F.col("text").alias("t_a")), "a").join(
        known.select(F.col("id").alias("b"), F.col("text").alias("t_b")), "b"
    )
    return stage(both.mapInPandas(_comparer(width, percent), "a long, b long").distinct(), "confirmed")


def _sketcher(width: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                found = sh.shingle_set(text, width)
                samples = sh.minima(found, sh.COARSE[0])
                rows.append((key, len(found), sh.digest(found), sh.band_keys(samples), sh.odd_sketch(samples, sh.COARSE[1])))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "digest", "bands", "sketch"])

    return sketch


def _fine_sketcher(width: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sketches = [sh.odd_sketch(sh.minima(sh.shingle_set(text, width), sh.FINE[0]), sh.FINE[1]) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "fine": sketches})

    return sketch


def _comparer(width: int, percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parsed: dict[str, np.ndarray] = {}
        size = 0
        for batch in batches:
            same = []
            for texts in zip(batch["t_a"], batch["t_b"], strict=True):
                for text in texts:
                    if text not in parsed:
                        if size > PARSED:
                            parsed, size = {t: parsed[t] for t in texts if t in parsed}, 0
                        parsed[text] = sh.shingle_set(text, width)
                        size += len(parsed[text])
                left, right = (parsed[text] for text in texts)
                common = len(np.intersect1d(left, right, assume_unique=True))
                same.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.loc[same, ["a", "b"]]

    return compare
