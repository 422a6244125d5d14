"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalpub.llm.joins import BROADCAST_BYTES
from portalpub.session import work_root

EDGE_BYTES = 64  # an edge has two nodes, each with its least neighbour


def _to_least(edges: DataFrame, larger: bool, small: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them and the node itself.

    With ``larger`` only neighbours above the node are linked, else the node and those below it. ``small`` says that a row
    per node can be broadcast.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        linked = both.where("b > a").join(F.broadcast(least) if small else least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        linked = down.join(F.broadcast(least) if small else least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return linked.where("a != b")


def _shape(edges: DataFrame) -> tuple[int, bool]:
    """How many edges there are, and whether every ``a`` has just one and is no other's ``b``."""
    ends = edges.select(F.explode(F.expr("array(struct(a as node, 1 as down, 0 as up), struct(b as node, 0 as down, 1 as up))")).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.down").alias("down"), F.max("end.up").alias("up"))
    count, deepest = nodes.agg(F.sum("down"), F.max(F.expr("down + if(down > 0, up, 0)"))).first()
    return count or 0, (deepest or 0) <= 1


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, named by its least node.

    ``edges`` has two BIGINT columns ``a`` and ``b``; loops and repeats don't matter. It is read several times, so it should
    be stored. Returns ``node`` and ``component``. Neighbours are linked to the least one near them, above and below
    in turn, until every component is a star. Least neighbours are aggregated before the shuffle,
    so a node may have any number of them.
    """
    work_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a != b")
    count, stars = edges.count(), False
    while not stars:
        small = count * EDGE_BYTES <= BROADCAST_BYTES
        edges = _to_least(_to_least(edges, True, small), False, small).distinct().checkpoint()
        count, stars = _shape(edges)
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
