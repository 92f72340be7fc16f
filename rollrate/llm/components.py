"""Connected components of a large link table, by star contraction.

Every round rewrites the links so that each node points to a smaller node of
its component. Path lengths about halve per round, so a chain of a million
nodes needs some twenty rounds and the stars that near-duplicate search
produces need one or two. Links, nodes and components stay distributed; only
two counts per round reach the driver. Each half round is a staged table, so a
lost executor costs a re-read, and a node with very many links is split by
adaptive execution because both join sides come straight from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollrate.functions.stage import stage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node
    of ``links``. Links with a null end or from a node to itself add nothing;
    repeated links count once. Nodes can be of any type that has an order."""
    edges = stage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct(),
        "links",
    )
    while True:
        top = _lowest(edges)
        higher = top.select(F.col("component").alias("next"), F.col("node").alias("component"))
        if edges.count() == top.count() and edges.join(higher, "component", "left_semi").isEmpty():
            break
        jumped = stage(
            edges.join(higher, "component", "left").select("node", F.coalesce("next", "component").alias("component")), "jumped"
        )
        top = _lowest(jumped)
        hung = jumped.join(top.withColumnRenamed("component", "top"), "node").where(F.col("component") != F.col("top"))
        edges = stage(
            hung.select(F.col("component").alias("node"), F.col("top").alias("component")).unionByName(top).distinct(), "links"
        )
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.unionByName(roots)


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest node that each node points to."""
    return stage(edges.groupBy("node").agg(F.min("component").alias("component")), "lowest")
