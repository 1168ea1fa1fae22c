"""Geometry as plain column expressions: points, great-circle distance, GeoJSON
polygons, area-weighted centroids and strict point-in-polygon tests.

No geometry library is involved. Points are ``struct<lng, lat>``; a zone geometry
is ``array<array<array<array<double>>>>``: polygons, rings (outer first, then holes),
``[lng, lat]`` positions. Polygon edges are planar in lng/lat, which is accurate for
city-sized zones that do not cross the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.jsontext import is_json_object

# Mean earth radius in metres used for every great-circle distance.
EARTH_RADIUS_M = 6371008.8


def geo_point(lng: Column, lat: Column) -> Column:
    """``struct(lng, lat)``; NULL when either is NULL, NaN or out of range."""
    valid = lng.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    return F.when(valid, F.struct(lng.alias("lng"), lat.alias("lat")))


def haversine_m(lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres; NULL if any coordinate is NULL."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lng2 - lng1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding can push h a hair above 1; `least` would skip NULLs, so clamp with `when`.
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))


def point_distance_m(a: Column, b: Column) -> Column:
    """Great-circle metres between two ``struct<lng, lat>`` points."""
    return haversine_m(a["lng"], a["lat"], b["lng"], b["lat"])


def parse_geojson_polygons(text: Column) -> Column:
    """Coordinates of a GeoJSON Polygon or MultiPolygon as a list of polygons.

    NULL when the text is not valid JSON, the type is neither, the coordinates are
    not numeric positions, or a ring has fewer than four positions or is not closed.
    A Polygon becomes a one-element list.
    """
    parsed_ok = is_json_object(text)
    head = F.from_json(text, "type string, coordinates string")
    polygon = F.from_json(head["coordinates"], "array<array<array<double>>>")
    multi = F.from_json(head["coordinates"], "array<array<array<array<double>>>>")
    geom = (
        F.when(parsed_ok & (head["type"] == "Polygon"), F.array(polygon))
        .when(parsed_ok & (head["type"] == "MultiPolygon"), multi)
    )

    def ring_ok(r: Column) -> Column:
        closed = F.get(r, 0) == F.get(r, F.size(r) - 1)
        numeric = F.forall(r, lambda v: (F.size(v) >= 2) & F.get(v, 0).isNotNull() & F.get(v, 1).isNotNull())
        return (F.size(r) >= 4) & closed & numeric

    ok = F.forall(geom, lambda p: p.isNotNull() & F.forall(p, lambda r: r.isNotNull() & ring_ok(r)))
    return F.when(ok, geom)


def ring_edges(ring: Column, ox: Column | float = 0.0, oy: Column | float = 0.0) -> Column:
    """Edges of a closed ring as ``struct(ax, ay, bx, by)``, shifted by an origin."""
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    starts = F.slice(ring, 1, n)
    ends = F.slice(ring, 2, n)
    return F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(
            (a[0] - ox).alias("ax"), (a[1] - oy).alias("ay"), (b[0] - ox).alias("bx"), (b[1] - oy).alias("by")
        ),
    )


def _sum(arr: Column, value) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, e: acc + value(e))


def polygon_centroid(geom: Column) -> Column:
    """Area-weighted centroid ``struct(lng, lat)`` in planar lng/lat.

    Holes are subtracted whatever their winding. Sums are taken relative to the
    first vertex, which keeps the cross products small. NULL for NULL geometry or
    zero total area.
    """
    origin = F.get(F.get(F.get(geom, 0), 0), 0)
    ox = F.get(origin, 0)
    oy = F.get(origin, 1)

    def ring_terms(ring: Column, idx: Column) -> Column:
        edges = ring_edges(ring, ox, oy)

        def cross(e: Column) -> Column:
            return e["ax"] * e["by"] - e["bx"] * e["ay"]

        a2 = _sum(edges, cross)
        mx = _sum(edges, lambda e: (e["ax"] + e["bx"]) * cross(e))
        my = _sum(edges, lambda e: (e["ay"] + e["by"]) * cross(e))
        weight = F.when(idx == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.signum(a2)
        return F.struct((weight * a2).alias("a2"), (weight * mx).alias("mx"), (weight * my).alias("my"))

    terms = F.flatten(F.transform(geom, lambda p: F.transform(p, ring_terms)))
    a2 = _sum(terms, lambda t: t["a2"])
    mx = _sum(terms, lambda t: t["mx"])
    my = _sum(terms, lambda t: t["my"])
    return F.when(
        geom.isNotNull() & (a2 != 0),
        F.struct((ox + mx / (a2 * 3.0)).alias("lng"), (oy + my / (a2 * 3.0)).alias("lat")),
    )


def geometry_bbox(geom: Column) -> Column:
    """``struct(min_lng, min_lat, max_lng, max_lat)`` over all vertices."""
    vertices = F.flatten(F.flatten(geom))
    xs = F.transform(vertices, lambda v: v[0])
    ys = F.transform(vertices, lambda v: v[1])
    return F.struct(
        F.array_min(xs).alias("min_lng"),
        F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lng"),
        F.array_max(ys).alias("max_lat"),
    )


def _crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """Edge crosses the ray from (px, py) towards +lng (even-odd rule, no division)."""
    straddles = (e["ay"] > py) != (e["by"] > py)
    t = (px - e["ax"]) * (e["by"] - e["ay"]) - (e["bx"] - e["ax"]) * (py - e["ay"])
    return straddles & (((e["by"] > e["ay"]) & (t < 0)) | ((e["by"] < e["ay"]) & (t > 0)))


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    collinear = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"]) == 0
    within_x = px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
    within_y = py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))
    return collinear & within_x & within_y


def _ring_contains(edges: Column, px: Column, py: Column) -> Column:
    """(px, py) strictly inside a closed ring: odd crossings and not on an edge."""
    odd = F.size(F.filter(edges, lambda e: _crosses_ray(e, px, py))) % 2 == 1
    return odd & ~F.exists(edges, lambda e: _on_edge(e, px, py))


def _ring_touches(edges: Column, px: Column, py: Column) -> Column:
    """(px, py) inside a ring or on its boundary."""
    odd = F.size(F.filter(edges, lambda e: _crosses_ray(e, px, py))) % 2 == 1
    return odd | F.exists(edges, lambda e: _on_edge(e, px, py))


def geometry_edges(geom: Column) -> Column:
    """The geometry with each ring as a list of its edges."""
    return F.transform(geom, lambda p: F.transform(p, lambda r: ring_edges(r)))


def edges_contain(polygons: Column, px: Column, py: Column) -> Column:
    """``geometry_contains`` for the result of ``geometry_edges``. Edges that lie wholly above,
    below or to the left (smaller lng) of the point may be missing."""
    def polygon_contains(p: Column) -> Column:
        holes = F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0)))
        return (
            (F.size(p) > 0)
            & _ring_contains(F.get(p, 0), px, py)
            & F.forall(holes, lambda h: ~_ring_touches(h, px, py))
        )

    return F.coalesce(F.exists(polygons, polygon_contains) & px.isNotNull() & py.isNotNull(), F.lit(False))


def geometry_contains(geom: Column, px: Column, py: Column) -> Column:
    """Strict containment: inside some polygon's outer ring and outside all of its
    holes, with points on any edge outside. NULL geometry or point gives false."""
    return edges_contain(geometry_edges(geom), px, py)


def edge_meets_square(e: Column, x: Column, y: Column, half: Column) -> Column:
    """Some of an edge lies in the square around (x, y) that reaches ``half`` to each side."""
    apart = F.abs((e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"]))
    return (
        (F.least(e["ax"], e["bx"]) <= x + half) & (F.greatest(e["ax"], e["bx"]) >= x - half)
        & (F.least(e["ay"], e["by"]) <= y + half) & (F.greatest(e["ay"], e["by"]) >= y - half)
        & (apart <= half * (F.abs(e["bx"] - e["ax"]) + F.abs(e["by"] - e["ay"])))
    )
