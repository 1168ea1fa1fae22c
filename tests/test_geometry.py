"""Geometry column functions on hand-made shapes with known answers."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from kerbside.functions import geo

SQUARE = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]]
SQUARE_CW = [[[0.0, 0.0], [0.0, 4.0], [4.0, 4.0], [4.0, 0.0], [0.0, 0.0]]]
HOLE = [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]
HOLE_CW = list(reversed(HOLE))


def _geojson(kind: str, coords) -> str:
    return json.dumps({"type": kind, "coordinates": coords})


@pytest.fixture(scope="module")
def shapes(spark):
    # Made-up polygons for the test: a square, the same square clockwise, a square
    # with a hole, a two-part polygon, and several broken texts.
    rows = [
        ("square", _geojson("Polygon", SQUARE)),
        ("square_cw", _geojson("Polygon", SQUARE_CW)),
        ("holed", _geojson("Polygon", [SQUARE[0], HOLE_CW])),
        ("multi", _geojson("MultiPolygon", [SQUARE, [[[10.0, 0.0], [12.0, 0.0], [12.0, 2.0], [10.0, 2.0], [10.0, 0.0]]]])),
        ("bad_json", "{bad"),
        ("unclosed", _geojson("Polygon", [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]])),
        ("short_ring", _geojson("Polygon", [[[0.0, 0.0], [1.0, 0.0], [0.0, 0.0]]])),
        ("point", _geojson("Point", [1.0, 2.0])),
        ("null", None),
    ]
    df = spark.createDataFrame(rows, "name string, text string")
    return df.withColumn("geom", geo.parse_geojson_polygons(F.col("text"))).withColumn(
        "c", geo.polygon_centroid(F.col("geom"))
    )


def test_invalid_texts_give_null(shapes):
    bad = {r["name"] for r in shapes.where(F.col("geom").isNull()).collect()}
    assert bad == {"bad_json", "unclosed", "short_ring", "point", "null"}


def test_polygon_becomes_one_part(shapes):
    row = shapes.where(F.col("name") == "square").first()
    assert len(row["geom"]) == 1 and row["geom"][0] == SQUARE


def test_centroids(shapes):
    got = {r["name"]: r["c"] for r in shapes.collect()}
    assert got["square"]["lng"] == pytest.approx(2.0) and got["square"]["lat"] == pytest.approx(2.0)
    assert got["square_cw"]["lng"] == pytest.approx(2.0)
    # Square of area 16 minus a unit hole centred at (1.5, 1.5).
    expect = (16 * 2.0 - 1 * 1.5) / 15
    assert got["holed"]["lng"] == pytest.approx(expect) and got["holed"]["lat"] == pytest.approx(expect)
    # Two parts: 16 at (2, 2) and 4 at (11, 1).
    assert got["multi"]["lng"] == pytest.approx((16 * 2 + 4 * 11) / 20)
    assert got["multi"]["lat"] == pytest.approx((16 * 2 + 4 * 1) / 20)
    assert got["bad_json"] is None


@pytest.mark.parametrize(
    "name,x,y,inside",
    [
        ("square", 2.0, 2.0, True),
        ("square", 0.0, 2.0, False),  # on an edge
        ("square", 4.0, 4.0, False),  # on a corner
        ("square", 5.0, 2.0, False),
        ("square_cw", 3.0, 3.0, True),
        ("holed", 1.5, 1.5, False),  # in the hole
        ("holed", 1.0, 1.5, False),  # on the hole's edge
        ("holed", 3.0, 3.0, True),
        ("multi", 11.0, 1.0, True),
        ("multi", 7.0, 1.0, False),
        ("bad_json", 1.0, 1.0, False),
    ],
)
def test_strict_containment(shapes, name, x, y, inside):
    row = shapes.where(F.col("name") == name).select(
        geo.geometry_contains(F.col("geom"), F.lit(x), F.lit(y)).alias("inside")
    ).first()
    assert row["inside"] is inside


def test_haversine_matches_python(spark):
    def hav(lng1, lat1, lng2, lat2):
        p1, p2 = math.radians(lat1), math.radians(lat2)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
        return 2 * geo.EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))

    pts = [(4.9, 52.37, 4.91, 52.38), (-179.9, 10.0, 179.9, 10.0), (0.0, 0.0, 180.0, 0.0), (4.9, 52.0, None, 52.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    for (a, b, c, d), g in zip(pts, got):
        if c is None:
            assert g is None
        else:
            assert g == pytest.approx(hav(a, b, c, d), rel=1e-12)


def test_geo_point_rejects_out_of_range(spark):
    df = spark.createDataFrame([(4.9, 52.3), (4.9, 95.0), (None, 1.0), (181.0, 0.0)], "lng double, lat double")
    got = [r[0] for r in df.select(geo.geo_point(F.col("lng"), F.col("lat"))).collect()]
    assert got[0] is not None and got[1:] == [None, None, None]
