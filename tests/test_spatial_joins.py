"""Grid spatial joins against brute force on random and awkward points."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kerbside.functions import geo
from kerbside.operators import spatial
from kerbside.operators.spatial import nearest, radius_pairs, zone_matches


def _points(spark, n, seed, prefix, spread=0.05, extra=()):
    rnd = random.Random(seed)
    rows = [(f"{prefix}{i}", 4.9 + rnd.uniform(-spread, spread), 52.37 + rnd.uniform(-spread, spread)) for i in range(n)]
    rows += list(extra)
    return spark.createDataFrame(rows, "id string, x double, y double")


@pytest.mark.parametrize("radius", [50.0, 500.0, 3000.0])
def test_radius_pairs_equal_brute_force(spark, radius):
    # Awkward points: near the antimeridian, near a pole, a NULL coordinate.
    odd_c = [("c_am", 179.999, 10.0), ("c_pole", 0.0, 89.999), ("c_null", None, 1.0)]
    odd_p = [("p_am", -179.999, 10.0), ("p_pole", 120.0, 89.9995), ("p_null", 1.0, None)]
    c = _points(spark, 60, 1, "c", extra=odd_c).select(F.col("id").alias("cid"), F.col("x").alias("cx"), F.col("y").alias("cy"))
    p = _points(spark, 200, 2, "p", extra=odd_p).select(F.col("id").alias("pid"), F.col("x").alias("px"), F.col("y").alias("py"))
    got = {(r.cid, r.pid) for r in radius_pairs(c, p, radius, ("cx", "cy"), ("px", "py")).collect()}
    brute = c.crossJoin(p).where(geo.haversine_m(F.col("cx"), F.col("cy"), F.col("px"), F.col("py")) <= radius)
    want = {(r.cid, r.pid) for r in brute.collect()}
    assert got == want
    if radius >= 500.0:
        # About 220 m apart across the antimeridian, and close to the pole.
        assert ("c_am", "p_am") in got and ("c_pole", "p_pole") in got


def test_nearest_equals_brute_force(spark):
    far = [("q_far", -70.0, -30.0), ("q_none", None, None)]
    q = _points(spark, 150, 3, "q", spread=0.3, extra=far).select(
        F.col("id").alias("qid"), F.col("x").alias("qx"), F.col("y").alias("qy")
    )
    t = _points(spark, 40, 4, "t", spread=0.3).select(
        F.col("id").alias("tid"), F.col("x").alias("tx"), F.col("y").alias("ty"), F.lit("n").alias("payload")
    )
    got = {r.qid: (r.tid, r.distance_m) for r in nearest(q, t, "qid", ("qx", "qy"), "tid", ("tx", "ty"), ["payload"]).collect()}
    d = geo.haversine_m(F.col("qx"), F.col("qy"), F.col("tx"), F.col("ty"))
    pairs = q.where(F.col("qx").isNotNull()).crossJoin(t).withColumn("d", d)
    best = pairs.groupBy("qid").agg(F.min(F.struct("d", "tid")).alias("b")).collect()
    want = {r.qid: (r.b.tid, r.b.d) for r in best}
    assert set(got) == set(want)
    for k, (tid, dist) in want.items():
        assert got[k][0] == tid and got[k][1] == pytest.approx(dist)


def test_nearest_without_targets_is_empty(spark):
    q = _points(spark, 5, 5, "q").select(F.col("id").alias("qid"), F.col("x").alias("qx"), F.col("y").alias("qy"))
    t = spark.createDataFrame([], "tid string, tx double, ty double")
    assert nearest(q, t, "qid", ("qx", "qy"), "tid", ("tx", "ty"), []).count() == 0


def test_zone_matches_equal_brute_force(spark):
    # Made-up zones: two overlapping squares, one with a hole, and a far one.
    zones = spark.createDataFrame(
        [
            ("A", [[[[4.88, 52.36], [4.92, 52.36], [4.92, 52.39], [4.88, 52.39], [4.88, 52.36]],
                    [[4.89, 52.37], [4.90, 52.37], [4.90, 52.38], [4.89, 52.38], [4.89, 52.37]]]]),
            ("B", [[[[4.91, 52.35], [4.95, 52.35], [4.95, 52.40], [4.91, 52.40], [4.91, 52.35]]]]),
            ("C", [[[[5.5, 51.0], [5.6, 51.0], [5.6, 51.1], [5.5, 51.0]]]]),
        ],
        "zone_id string, geom array<array<array<array<double>>>>",
    )
    edge = [("on_edge", 4.88, 52.37), ("in_hole", 4.895, 52.375)]
    pts = _points(spark, 300, 6, "p", spread=0.05, extra=edge).select(F.col("id").alias("pid"), "x", "y")
    got = {(r.pid, r.zone_id) for r in zone_matches(pts, zones, ("x", "y"), "geom", ["zone_id"]).collect()}
    brute = pts.crossJoin(zones).where(geo.geometry_contains(F.col("geom"), F.col("x"), F.col("y")))
    want = {(r.pid, r.zone_id) for r in brute.collect()}
    assert got == want
    assert not any(p in ("on_edge", "in_hole") for p, _ in got)


@pytest.mark.parametrize("cell_deg", [0.0005, 0.02, 1.0, 45.0])
def test_radius_pairs_any_cell_size(spark, cell_deg):
    c = _points(spark, 40, 8, "c").select(F.col("id").alias("cid"), F.col("x").alias("cx"), F.col("y").alias("cy"))
    p = _points(spark, 120, 9, "p").select(F.col("id").alias("pid"), F.col("x").alias("px"), F.col("y").alias("py"))
    got = {(r.cid, r.pid) for r in radius_pairs(c, p, 800.0, ("cx", "cy"), ("px", "py"), cell_deg=cell_deg).collect()}
    brute = c.crossJoin(p).where(geo.haversine_m(F.col("cx"), F.col("cy"), F.col("px"), F.col("py")) <= 800.0)
    assert got == {(r.cid, r.pid) for r in brute.collect()}


@pytest.mark.parametrize("cell_deg", [0.001, 0.3])
def test_zone_matches_any_cell_size(spark, cell_deg):
    # Made-up zone: an L-shaped polygon.
    zones = spark.createDataFrame(
        [("L", [[[[4.88, 52.35], [4.94, 52.35], [4.94, 52.37], [4.90, 52.37], [4.90, 52.40], [4.88, 52.40], [4.88, 52.35]]]])],
        "zone_id string, geom array<array<array<array<double>>>>",
    )
    pts = _points(spark, 300, 10, "p", spread=0.05).select(F.col("id").alias("pid"), "x", "y")
    got = {r.pid for r in zone_matches(pts, zones, ("x", "y"), "geom", ["zone_id"], cell_deg=cell_deg).collect()}
    want = {r.pid for r in pts.crossJoin(zones).where(geo.geometry_contains(F.col("geom"), F.col("x"), F.col("y"))).collect()}
    assert got == want and want


def test_far_queries_meet_few_targets(spark, monkeypatch):
    """Places on another continent compare few targets, however many targets there are."""
    met = []
    search = spatial.nearest_candidates

    def counted(queries, targets, key):
        found = search(queries, targets, key)
        met.append(found.join(targets.select(spatial._cube(spatial.LEAF_LEVEL).alias("_cube")), "_cube").count())
        return found

    monkeypatch.setattr(spatial, "nearest_candidates", counted)
    q = spark.createDataFrame([(f"q{i}", -70.0 - i, -30.0 + i) for i in range(20)], "qid string, qx double, qy double")
    for n in (200, 5000):
        t = _points(spark, n, 11, "t", spread=0.5).select(F.col("id").alias("tid"), F.col("x").alias("tx"), F.col("y").alias("ty"))
        got = {r.qid: r.tid for r in nearest(q, t, "qid", ("qx", "qy"), "tid", ("tx", "ty"), []).collect()}
        d = geo.haversine_m(F.col("qx"), F.col("qy"), F.col("tx"), F.col("ty"))
        best = q.crossJoin(t).groupBy("qid").agg(F.min(F.struct(d.alias("d"), "tid")).alias("b")).collect()
        assert got == {r.qid: r.b.tid for r in best}
    assert max(met) <= 20 * 10


def test_nearest_takes_the_first_of_equal_targets(spark):
    q = spark.createDataFrame([("q", 180.0, 0.0), ("same", 5.0, 52.0)], "qid string, qx double, qy double")
    t = spark.createDataFrame(
        [("b", -179.99, 0.0), ("a", -179.99, 0.0), ("c", 5.0, 52.0), ("d", 5.0, 52.0)], "tid string, tx double, ty double")
    got = {r.qid: (r.tid, r.distance_m) for r in nearest(q, t, "qid", ("qx", "qy"), "tid", ("tx", "ty"), []).collect()}
    assert got["q"][0] == "a" and got["q"][1] == pytest.approx(1112, abs=1)
    assert got["same"] == ("c", 0.0)


def test_huge_zone_is_listed_in_few_cells(spark):
    # Made-up zones: one spans half the globe, one a few streets.
    ring = lambda x0, y0, x1, y1: [[[[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]]]
    zones = spark.createDataFrame(
        [("huge", ring(-90.0, -80.0, 90.0, 80.0)), ("small", ring(4.88, 52.36, 4.92, 52.39))], "zone_id string, geom array<array<array<array<double>>>>")
    boxed = zones.withColumn("box", geo.geometry_bbox(F.col("geom")))
    sizes = boxed.select(F.size(spatial._box_cells(F.col("box"), spatial._box_level(F.col("box"), 0.01), 0.01)).alias("n")).collect()
    assert max(r.n for r in sizes) <= 100
    pts = spark.createDataFrame([(4.9, 52.37), (-60.0, 10.0), (120.0, 0.0)], "x double, y double")
    got = {(r.x, r.zone_id) for r in zone_matches(pts, zones, ("x", "y"), "geom", ["zone_id"]).collect()}
    assert got == {(4.9, "huge"), (4.9, "small"), (-60.0, "huge")}
    assert [(r.a, r.b) for r in spatial.box_pairs(boxed, "zone_id", "box").collect()] == [("huge", "small")]
