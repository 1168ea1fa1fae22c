"""Greatest distances from outlines against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from kerbside import jobs
from kerbside.operators import farthest
from kerbside.plans import analytics

RADIUS_M = 6_371_008.8


def all_pairs(points: np.ndarray) -> float:
    lat, lng = np.radians(points).T
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lng[:, None] - lng) / 2) ** 2
    return float(2 * RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1))).max())


def test_shapes_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(farthest, "PIECE_POINTS", 150)  # several pieces for each shape
    rng = np.random.default_rng(2)
    cloud, turn = rng.normal(size=(700, 2)), rng.uniform(0, 2 * np.pi, 700)
    ring = np.column_stack([np.sin(turn), np.cos(turn)])
    shapes = {
        "cloud": [52.4, 4.9] + cloud * 0.01,
        "line": np.column_stack([52 + np.arange(700) * 1e-5, np.full(700, 4.9)]),
        "meridian": [10, 180] + cloud * 0.5,
        "ring": [52.4, 4.9] + ring * 0.001,
        "clusters": np.array([[52, 4], [52, 5], [52.8, 4.5]])[rng.integers(0, 3, 700)] + cloud * 1e-4,
        "pole": np.column_stack([89.9 - np.abs(cloud[:, 0]), rng.uniform(-180, 180, 700)]),
        "continent": [20, 10] + rng.uniform(-25, 25, (700, 2)),
        "globe": np.column_stack([rng.uniform(-90, 90, 700), rng.uniform(-180, 180, 700)]),
        "two": np.array([[52.0, 4.0], [52.0, 4.0000001]]),
    }
    shapes["meridian"][:, 1] = (shapes["meridian"][:, 1] + 180) % 360 - 180
    rows = [(name, float(a), float(b)) for name, points in shapes.items() for a, b in points]
    rows += [("still", 1.0, 1.0)] * 3 + [("half", 1.0, None), ("half", 1.0, 2.0), (None, 1.0, 2.0), (None, 1.0, 3.0)] + rows[:50]
    got = {r.k: (r.n, r.metres) for r in farthest.greatest_distances(spark.createDataFrame(rows, "k string, latitude double, longitude double"), "k").collect()}
    assert got.keys() == shapes.keys()
    for name, points in shapes.items():
        assert got[name] == (len(points), pytest.approx(all_pairs(points), rel=1e-9, abs=1e-6)), name


def test_a_garage_with_very_many_positions(spark):
    many = spark.range(100_000).selectExpr("'g' as location_id", "52 + id % 317 * 1e-5 as latitude", "4 + id div 317 * 1e-5 as longitude")
    found = analytics.garage_moves_hull(many).first()
    corners = np.array([[52, 4], [52 + 316e-5, 4 + 314e-5], [52, 4 + 315e-5], [52 + 316e-5, 4]])
    assert (found.positions, found.max_shift_m) == (100_000, pytest.approx(all_pairs(corners), abs=0.01))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_garages_match_the_comparison_of_all_positions(spark, data_dir, scale):
    rows = lambda df: {r.location_id: (r.positions, round(r.max_shift_m, 4)) for r in df.collect()}
    source = f"{data_dir}/{scale}"
    assert rows(jobs.garage_moves_hull(spark, source)) == rows(jobs.garage_moves(spark, source)) != {}
