"""A Merkle manifest: one root digest that vouches for every row of a table.

A row's leaf is the SHA-256 of its fields. The leaves of one group (a language,
say) form a tree of their own in key order, and the groups' roots form the tree
above them. Every run of eight neighbours becomes one parent, a shorter last run
too, until one node is left. A row is checked against the root alone, from its
leaf and its siblings on the way up: its proof.

Nodes are numbered across the whole table, so a tree is cut into blocks of 4,096
neighbours, however large its group is. Inside a block, lag and lead columns at
fixed offsets hold a node's siblings, masked by its slot and its run's length,
and each run's first row hashes the parent. One shuffle serves four levels; the
blocks' tops, a 4,096th of the rows, go on in the same way.

Nulls have a mark of their own, rows without a group come first, and so do rows
without a key. Equal rows are leaves of their own. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollrate.functions.stage import small_side, stage
from rollrate.llm.columns import quoted

ARITY = 8
HEIGHT = 4
BLOCK = ARITY**HEIGHT

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, key: str = "doc_id", group: str = "lang", received: Mapping[str, str] | None = None
) -> DataFrame:
    """Per row: its key, ``leaf``, ``subroot`` (of its group), ``root``,
    ``proof_sha256`` (digest of its siblings), ``folded_root`` and ``verified``.

    ``received`` names, for some fields, the column that holds the value as
    another copy of the table has it. ``folded_root`` is worked out from that
    copy's row and the original siblings; ``verified`` says that it is the root."""
    copy = {f: f for f in fields} | dict(received or {})
    leaves = stage(
        docs.select(
            F.col(quoted(key)).alias("key"),
            # Keeps the order of the names, with null before the empty name.
            F.coalesce(F.concat(F.lit("="), F.col(quoted(group)).cast("string")), F.lit("")).alias("tree"),
            leaf(*[F.col(quoted(f)) for f in fields]).alias("node"),
            leaf(*[F.col(quoted(copy[f])) for f in fields]).alias("received"),
        ),
        "leaves",
    )
    tiers = _tiers(_numbered(leaves, "key", "node"))
    groups = _tiers(_numbered(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"), "group"))

    top = groups.pop().select("tree", "place", F.col("node").alias("root"), F.expr("array()").cast(PATH).alias("above"))
    for tier in reversed(groups):
        top = _below(tier, top)
    top = top.select(F.col("group").alias("tree"), "root", "above")
    rows = tiers.pop().withColumnRenamed("node", "subroot").drop("size").join(top, "tree")
    for tier in reversed(tiers):
        rows = _below(tier, rows)

    siblings = F.array_join(F.transform("above", lambda level: F.concat(level["left"], level["right"])), "")
    folded = F.aggregate("above", F.col("received"), lambda node, level: _digest(level["left"], node, level["right"]))
    return rows.select(
        F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root", _digest(siblings).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


PATH = "array<struct<left:string,right:string>>"


def leaf(*values: Column) -> Column:
    """Digest of one row. Each value follows its length in bytes, so that no two
    rows read the same."""
    texts = [v.cast("string") for v in values]
    return _digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds ``place``, a node's position in its tree, and ``size``, the number of
    the tree's nodes. No tree comes together: sorted ranges are numbered in
    parallel, and a range goes on where the tree's earlier ranges end."""
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stage(ordered.withColumn("id", F.monotonically_increasing_id()), "ordered").withColumn("range", F.shiftright("id", 33))
    parts = ordered.groupBy("tree", "range").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("tree", "range", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    placed = ordered.join(small_side(stage(starts, "starts")), ["tree", "range"])
    return placed.withColumn("place", F.col("id") + F.col("shift")).drop("id", "range", "shift")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, and so on up to one node a tree."""
    tiers = [nodes]
    while len(tiers) == 1 or not tiers[-1].where("size > 1").isEmpty():
        tops = _climbed(tiers[-1]).where(f"place % {BLOCK} = 0")
        tiers.append(stage(tops.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node")), "tops"))
    return tiers


def _climbed(nodes: DataFrame) -> DataFrame:
    """Adds ``block``, ``path`` (siblings of the node and its ancestors inside
    the block) and, on a block's first row, ``top``, the block's node above."""
    rows = nodes.withColumns({"block": F.expr(f"place div {BLOCK}"), "top": F.col("node")})
    block = Window.partitionBy("tree", "block").orderBy("place")
    levels = []
    for level in range(HEIGHT):
        step = ARITY**level  # rows between two nodes of this level
        nodes_left = F.ceil(F.col("size") / step)
        at = F.expr(f"place div {step}")
        slot = at % ARITY
        length = F.least(F.lit(ARITY), nodes_left - at + slot)
        before = [F.when(slot >= k, F.lag("top", k * step).over(block)) for k in range(ARITY - 1, 0, -1)]
        after = [F.when(slot + k < length, F.lead("top", k * step).over(block)) for k in range(1, ARITY)]
        rows = rows.withColumns({"left": F.concat_ws("", *before), "right": F.concat_ws("", *after)})
        parent = F.when(nodes_left > 1, _digest("top", "right")).otherwise(F.col("top"))
        rows = rows.withColumns(
            {
                f"level{level}": F.when((nodes_left > 1) & (F.col("place") % step == 0), F.struct("left", "right")),
                "top": F.when(F.col("place") % (step * ARITY) == 0, parent),
            }
        ).drop("left", "right")
        levels.append(f"level{level}")
    # The nearest row before a node that carries its ancestor is that ancestor's first leaf.
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = F.array_compact(F.array(*[F.last(c, ignorenulls=True).over(so_far) for c in levels]))
    return rows.withColumn("path", path).drop(*levels)


def _below(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes with the columns of the block above each, and in ``above`` all
    siblings from the node up to the root."""
    known = above.drop("node", "size", "key", "received").withColumnsRenamed({"place": "block", "above": "further"})
    if "group" in known.columns:
        known = known.drop("group")
    rows = _climbed(nodes).join(known, ["tree", "block"])
    return rows.withColumn("above", F.concat("path", "further")).drop("path", "further", "block", "top")
