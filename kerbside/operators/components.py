"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import checkpoint_root


def _spread(mins: DataFrame) -> DataFrame:
    # Without this the aggregate's own partitioning would serve the join, and a
    # node with very many edges could not be split over tasks.
    return mins.hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every greater neighbour of a node on the least node around it."""
    ends = edges.select(F.col("lo").alias("node"), F.col("lo").alias("least")).union(edges.select("hi", "lo"))
    mins = _spread(ends.groupBy("node").agg(F.min("least").alias("least")))
    return edges.join(mins, edges["lo"] == mins["node"]).select(F.col("least").alias("lo"), "hi").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its lesser neighbours on the least of them."""
    mins = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(_spread(mins), "hi").select(F.col("least").alias("lo"), F.col("lo").alias("hi"))
    return moved.where("lo < hi").union(mins.select(F.col("least").alias("lo"), "hi")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); the component is its
    least node. Nodes may be of any ordered type; NULL ends and self-loops add nothing.

    Alternating star contraction: every round replaces edges by shorter ones towards
    the least nodes, so a chain of n links needs about log n rounds. Each round is
    checkpointed, and the loop ends only when the edges no longer change.
    """
    checkpoint_root(edges.sparkSession)
    src, dst = edges.columns[:2]
    current = (
        edges.select(F.least(src, dst).alias("lo"), F.greatest(src, dst).alias("hi"), (F.col(src) != F.col(dst)).alias("_real"))
        .where("_real").select("lo", "hi").distinct().checkpoint()
    )
    seen = None
    while True:
        state = tuple(current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("lo", "hi"))).first())
        if state == seen or state[0] == 0:
            break
        seen = state
        current = _small_star(_large_star(current)).checkpoint()
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        current.select("lo", "lo").distinct()
    )
