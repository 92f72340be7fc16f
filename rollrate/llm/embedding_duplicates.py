"""Near-duplicate embeddings by iterative quantisation and multi-index hashing.

A rotation of the principal axes, fitted on a bounded sample so that rounding
each coordinate to its sign loses least, gives every vector a binary code. The
code is cut into tables: two vectors are compared when one table of theirs
holds the same bits. What is compared is reranked by the cosine of the original
vectors in double precision, so no link is wrong. Tables get more bits as vectors
get more, so that a vector meets some dozens of others in each, and more tables
make up for it: they miss about one pair in a thousand at the threshold.

Equal vectors count as one with a weight. A large bucket is cut into blocks and
each pair of blocks is one matrix product in its own group, which returns link
counts and one link per vector to its group, never the pairs.

Vectors link only with vectors of their own label and length. Null and zero
vectors, those with null or non-finite components, and those without a label
link with nothing. Rows without an id are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from rollrate.functions.stage import stage
from rollrate.llm.columns import quoted
from rollrate.llm.components import connected_components

MET = 64  # vectors of the largest group that share a table's bits, on average
MISSED = 0.001  # of pairs at the threshold
SAMPLE, SAMPLE_BYTES = 20_000, 32 << 20  # of vectors that the rotation is fitted on, at most
BLOCK = 1024  # vectors of a bucket compared at once with as many others


def near_duplicate_vectors(
    table: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Per vector ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept``."""
    rows = table.select(F.col(quoted(key)).cast("long").alias("id"), F.col(quoted(label)).cast("string").alias("label"), F.col(quoted(vector)).cast("array<double>").alias("vector"))
    rows = stage(rows.where("id is not null").mapInPandas(_directions, "id long, group string, place string, direction binary"), "directions")
    equal = stage(rows.where("place is not null").groupBy("group", "place").agg(F.min("id").alias("first"), F.count("*").alias("n")), "equal")
    firsts = rows.join(equal.select(F.col("first").alias("id"), "n"), "id").select("id", "n", "direction", "group")
    sample, size = [], 0
    for row in firsts.orderBy(F.xxhash64("id")).limit(SAMPLE).select("direction").toLocalIterator():
        sample.append(np.frombuffer(row[0]))
        size += len(row[0])
        if size > SAMPLE_BYTES:
            break
    largest = equal.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    tables, bits = table_shape(largest, cosine)
    coded = stage(firsts.mapInPandas(_coder(rotation(sample, tables * bits), tables), "id long, n long, direction binary, group string, codes array<int>"), "codes")

    entries = coded.select("id", F.posexplode("codes").alias("table", "code"), "group")
    sizes = stage(entries.groupBy("group", "table", "code").count().where("count > 1"), "buckets")
    met = stage(entries.join(sizes, ["group", "table", "code"]), "entries")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    cells = (
        met.select("id", "group", "table", "code", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .join(coded.drop("group"), "id")
        .select("id", "n", "direction", "codes", "table", "own", F.concat_ws("/", "group", "table", "code", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )
    linked = stage(cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(_comparer(cosine), "id long, links long, root long"), "linked")

    found = equal.join(linked.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
    found = found.join(connected_components(linked, "id", "root").withColumnRenamed("node", "first"), "first", "left")
    found = stage(found.select("place", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id")), "found")
    component = F.coalesce("component_id", "id")
    return rows.select("id", "place").join(found, "place", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def table_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """Number of tables and bits of each, for the largest group. A bit of two vectors differs as often
    as a random plane through the origin parts them."""
    bits = max(8, math.ceil(math.log2(max(vectors, 1) / MET)))
    same = (1 - math.acos(min(cosine, 1)) / math.pi) ** bits
    return max(1, math.ceil(math.log(MISSED) / math.log(1 - same))) if same < 1 else 1, bits


def rotation(sample: list[np.ndarray], bits: int, rounds: int = 30) -> np.ndarray:
    """Projects a vector to as many coordinates as the code has bits. Vectors
    shorter than the longest of the sample are taken as padded with zeros."""
    width = max([len(v) for v in sample], default=1)
    data = np.zeros((max(len(sample), 1), width))
    for row, found in zip(data, sample, strict=False):
        row[: len(found)] = found
    random = np.random.default_rng(5)
    _, _, axes = np.linalg.svd(data.T @ data)
    axes = axes[:bits].T
    if axes.shape[1] < bits:  # fewer axes than bits: more directions among them
        axes = axes @ random.normal(size=(axes.shape[1], bits))
    projected = data @ axes
    turn, _ = np.linalg.qr(random.normal(size=(bits, bits)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return axes @ turn


def _directions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unit vectors, the ``group`` of their label and length, and a ``place``
    that equal ones of a group share. A length has no slash, so whatever the
    label, no two groups have one name."""
    for batch in batches:
        groups, places, directions = [], [], []
        for label, vector in zip(batch["label"], batch["vector"], strict=True):
            values = np.array([] if vector is None else vector, float)
            largest = np.abs(values).max() if len(values) else 0
            if label is None or not np.isfinite(largest) or largest == 0:
                groups.append(None)
                places.append(None)
                directions.append(None)
                continue
            values = values / largest
            unit = (values / np.linalg.norm(values) + 0.0).tobytes()
            groups.append(f"{label}/{len(values)}")
            places.append(f"{groups[-1]}/{xxh3_128_hexdigest(unit)}")
            directions.append(unit)
        yield pd.DataFrame({"id": batch["id"], "group": groups, "place": places, "direction": directions})


def _coder(turn: np.ndarray, tables: int):
    powers = 1 << np.arange(turn.shape[1] // tables)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = []
            for direction in batch["direction"]:
                unit = np.frombuffer(direction)[: len(turn)]
                codes.append(((unit @ turn[: len(unit)] >= 0).reshape(tables, -1) @ powers).astype(np.int32))
            yield batch.assign(codes=codes)

    return code


def _comparer(cosine: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in _cells(batches):
            found = _links(cell, cosine)
            if len(found):
                yield found

    return compare


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Splits sorted rows by cell, also across batches."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        if rest and rest[0]["cell"].iat[0] != batch["cell"].iat[0]:
            yield pd.concat(rest)
            rest = []
        cuts = np.flatnonzero(batch["cell"].to_numpy()[1:] != batch["cell"].to_numpy()[:-1]) + 1
        parts = [batch.iloc[a:b] for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True)]
        for part in parts[:-1]:
            yield pd.concat([*rest, part]) if rest else part
            rest = []
        rest.append(parts[-1])
    if rest:
        yield pd.concat(rest)


def _links(cell: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Link counts of a cell's vectors, and a root for each linked one. A pair
    counts in the first table that it shares."""
    ids, n, own = (cell[c].to_numpy() for c in ("id", "n", "own"))
    units = np.stack([np.frombuffer(v) for v in cell["direction"]])
    a, b = np.nonzero(np.triu(units @ units.T >= cosine, 1))
    codes, table = np.stack(cell["codes"].to_numpy()), int(cell["table"].iat[0])
    counted = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
    first, second = cell["cell"].iat[0].rsplit("/", 2)[1:]
    if first != second:
        counted &= own[a] != own[b]
    a, b = a[counted], b[counted]
    links = np.bincount(a, n[b], len(ids)) + np.bincount(b, n[a], len(ids))
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]})

