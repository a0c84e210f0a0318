"""Connected components of very large graphs.

Edges are turned into stars: each node points at the smallest node that it can
reach. Two steps alternate. The large-star step links a node's larger neighbours
to its smallest one, the small-star step does so for its smaller neighbours. Both
keep components as they are, and every step brings the nodes nearer to the
smallest one of their component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """Point the neighbours of each node at the smallest of them and the node.
    The minimum combines before the shuffle, however many neighbours there are."""
    least = links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return links.join(least, "node")


def _sum(edges: DataFrame) -> tuple:
    """Tells two sets of edges apart."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first())


def components(edges: DataFrame, one: str, other: str) -> DataFrame:
    """``node, component`` for every node of an edge, where the component is its
    smallest node.

    Edges without one of their ends link nothing. A node linked only to itself is
    a component of its own. Every round is written to the shared checkpoint
    folder, and the rounds end when no edge changes.
    """
    given = edges.select(F.col(one).alias("node"), F.col(other).alias("other")).where("node IS NOT NULL AND other IS NOT NULL")
    ends = given.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    stars = staged(ends, "component-edges")
    before, now = None, _sum(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = staged(large.unionByName(stars.where("node = other")).distinct(), "component-large-stars")
        linked = _to_smallest(large)
        small = linked.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        stars = staged(small.where("node <> other").unionByName(stars.where("node = other")).distinct(), "component-stars")
        before, now = now, _sum(stars)
    nodes = stars.unionByName(stars.select(F.col("other").alias("node"), "other")).distinct()
    return nodes.groupBy("node").agg(F.min("other").alias("component"))
