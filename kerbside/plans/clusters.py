"""Garage proximity clusters: connected components of the "within link_m" graph.

Links come from a grid radius join, components from star contraction, which ends only
when every cluster is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.components import connected_components
from kerbside.operators.spatial import radius_pairs
from kerbside.plans.model_set import GARAGE_PLATFORM

LINK_M = 150.0


def garage_nodes(dim: DataFrame) -> DataFrame:
    """One node per garage with a point; a garage with several positions uses the
    least (longitude, latitude)."""
    g = dim.where((F.col("platform") == GARAGE_PLATFORM) & F.col("geom").isNotNull())
    best = g.groupBy("location_id").agg(F.min(F.struct(F.col("geom.lng").alias("lng"), F.col("geom.lat").alias("lat"))).alias("p"))
    return best.select("location_id", F.col("p.lng").alias("lng"), F.col("p.lat").alias("lat"))


def garage_proximity_clusters(dim: DataFrame, link_m: float = LINK_M) -> DataFrame:
    """Clusters of garages chained by links of at most ``link_m`` metres."""
    nodes = garage_nodes(dim)
    a = nodes.select(F.col("location_id").alias("src"), F.col("lng").alias("_ax"), F.col("lat").alias("_ay"))
    b = nodes.select(F.col("location_id").alias("dst"), F.col("lng").alias("_bx"), F.col("lat").alias("_by"))
    links = radius_pairs(a, b, link_m, ("_ax", "_ay"), ("_bx", "_by")).where(F.col("src") < F.col("dst"))
    linked = connected_components(links.select("src", "dst"))
    comp = nodes.join(linked, nodes["location_id"] == linked["node"], "left").select(
        F.col("location_id").alias("id"), F.coalesce("component", "location_id").alias("label"))
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "label").select(
        F.col("id").alias("location_id"), F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
