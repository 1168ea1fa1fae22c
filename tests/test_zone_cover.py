"""The grid cover of zones: cells inside, outside and on the edge."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from kerbside.functions import geo
from kerbside.operators import spatial

GEOM = "array<array<array<array<double>>>>"


def _star(rng, x, y, radius, corners):
    """A made-up closed ring with uneven corners around a point."""
    turns = [2 * math.pi * i / corners for i in range(corners)]
    reach = [radius * rng.uniform(0.4, 1.0) for _ in turns]
    ring = [[x + r * math.cos(t), y + r * math.sin(t)] for r, t in zip(reach, turns)]
    return ring + ring[:1]


def _zones(spark):
    rng = random.Random(3)
    shapes = [(f"star{n}", [[_star(rng, 4.9, 52.37, radius, n)]]) for n, radius in ((5, 0.003), (40, 0.05), (2000, 0.4))]
    holed = [_star(rng, 4.95, 52.3, 0.1, 12), _star(rng, 4.95, 52.3, 0.03, 9)]
    return spark.createDataFrame([*shapes, ("parts", [holed, [_star(rng, 5.2, 52.3, 0.05, 7)]])], f"zone_id string, geom {GEOM}")


def test_covered_zones_match_the_exact_test(spark):
    zones = _zones(spark)
    rng = random.Random(4)
    spread = [(4.9 + rng.gauss(0, s), 52.35 + rng.gauss(0, s)) for s in (0.002, 0.03, 0.3) for _ in range(700)]
    corners = [tuple(v[:2]) for r in zones.collect() for p in r.geom for ring in p for v in ring[:20]]
    grid = [(4.9 + i * 0.01 / 8, 52.37) for i in range(20)]
    pts = spark.createDataFrame([*spread, *corners, *grid, (float("nan"), 52.37), (None, 52.37)], "x double, y double").distinct()
    got = {(r.x, r.y, r.zone_id) for r in spatial.zone_matches(pts, zones, ("x", "y")).collect()}
    brute = pts.where("not isnan(x)").crossJoin(zones).where(geo.geometry_contains(F.col("geom"), F.col("x"), F.col("y")))
    assert got == {(r.x, r.y, r.zone_id) for r in brute.collect()} and len(got) > 500


def test_cells_inside_and_outside_are_told_apart(spark):
    ring = [[4.8, 52.0], [5.2, 52.0], [5.2, 52.4], [4.8, 52.4], [4.8, 52.0]]
    square = spark.createDataFrame([("square", [[ring]])], f"zone_id string, geom {GEOM}")
    sides = {None: 0, True: 0, False: 0}
    for r in spatial.zone_cover(square, "zone_id", "geom").collect():
        sides[r["_inside"]] += 1
    # The square spans five to six cells of 0.08 degrees a side.
    assert sides[True] >= 9 and sides[None] <= 27


def test_cells_keep_few_edges(spark):
    cover = spatial.zone_cover(_zones(spark).where("zone_id = 'star2000'"), "zone_id", "geom")
    kept = cover.select(F.size(F.flatten(F.flatten("_edges"))).alias("n")).agg(F.avg("n")).first()[0]
    assert kept < 2000 / 2
