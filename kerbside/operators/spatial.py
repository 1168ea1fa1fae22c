"""Spatial joins as equi-joins on a lng/lat grid, followed by an exact test.

* ``radius_pairs``: every (centre, point) pair within a great-circle radius. Each
  point sits in one cell; each centre is copied to the cells its circle's bounding
  box touches. A point has one cell, so no pair can appear twice.
* ``nearest``: the exact nearest target of every query point, with no distance
  cap. Targets lie in nested cubes on the unit sphere; queries descend from the
  largest cubes to the smallest and drop those that cannot hold their nearest
  target, so a far-off query meets a few targets only.
* ``zone_matches``: points strictly inside zone polygons. Each zone's bounding box
  is cut into a few cells, larger ones for larger zones, and points join on their cells.
  Cells wholly inside or outside a zone decide at once; only points of cells on the
  zone's edge take the ray-casting test, against the edges that matter for their cell.

Cells are an integer pair, so the joins are plain hash or sort-merge equi-joins and
adaptive execution picks broadcast only when a side is measured to be small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.geo import EARTH_RADIUS_M, edge_meets_square, edges_contain, geometry_bbox, geometry_edges, haversine_m
from kerbside.session import checkpoint_root

# The nearest-target search halves its cubes 18 times, to about 50 m, three halvings a step.
LEAF_LEVEL = 18
LEVEL_STEP = 3
# Slack for rounding in distances on the unit sphere, about 6 micrometres on the ground.
ROUNDING = 1e-12

# Zone coordinates beyond this many degrees are no places and match no point.
GRID_LIMIT_DEG = 360.0
# Edges this close to a cell count as inside it, far above rounding errors (0.1 mm on the ground).
EDGE_MARGIN_DEG = 1e-9


def _lng_cells(cell_deg: float) -> int:
    return max(1, int(math.floor(360.0 / cell_deg)))


def _cell_size_for(radius_m: float) -> float:
    """Cell edge (degrees) about twice the radius, chosen so whole cells tile 360°."""
    wanted = max(2.0 * math.degrees(radius_m / EARTH_RADIUS_M), 1e-4)
    n = _lng_cells(min(wanted, 360.0))
    return 360.0 / n


def point_cell(lng: Column, lat: Column, cell_deg: float) -> tuple[Column, Column]:
    """The one grid cell of a point."""
    nx = _lng_cells(cell_deg)
    cx = F.pmod(F.floor((lng + 180.0) / cell_deg).cast("bigint"), F.lit(nx))
    cy = F.floor((lat + 90.0) / cell_deg).cast("bigint")
    return cx, cy


def circle_cells(lng: Column, lat: Column, radius_m: float, cell_deg: float) -> Column:
    """Array of ``struct(cx, cy)`` covering the bounding box of a circle, with
    longitude wrap-around and all longitudes when the circle covers a pole."""
    nx = _lng_cells(cell_deg)
    ang = radius_m / EARTH_RADIUS_M
    dlat = math.degrees(ang)
    lat_lo = F.greatest(lat - dlat, F.lit(-90.0))
    lat_hi = F.least(lat + dlat, F.lit(90.0))
    ratio = F.lit(math.sin(min(ang, math.pi / 2))) / F.cos(F.radians(lat))
    all_lng = (F.abs(lat) + dlat >= 90.0) | (ratio >= 1.0) | F.lit(ang >= math.pi / 2)
    dlng = F.degrees(F.asin(F.when(ratio < 1.0, ratio).otherwise(F.lit(1.0))))
    x_lo = F.floor((lng - dlng + 180.0) / cell_deg).cast("bigint")
    x_hi = F.floor((lng + dlng + 180.0) / cell_deg).cast("bigint")
    xs = F.when(all_lng | (x_hi - x_lo + 1 >= nx), F.sequence(F.lit(0).cast("bigint"), F.lit(nx - 1).cast("bigint"))).otherwise(
        F.array_distinct(F.transform(F.sequence(x_lo, x_hi), lambda i: F.pmod(i, F.lit(nx).cast("bigint"))))
    )
    y_lo = F.floor((lat_lo + 90.0) / cell_deg).cast("bigint")
    y_hi = F.floor((lat_hi + 90.0) / cell_deg).cast("bigint")
    ys = F.sequence(y_lo, y_hi)
    return F.flatten(F.transform(xs, lambda x: F.transform(ys, lambda y: F.struct(x.alias("cx"), y.alias("cy")))))


def radius_pairs(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    centre_xy: tuple[str, str],
    point_xy: tuple[str, str],
    distance_col: str = "distance_m",
    cell_deg: float | None = None,
) -> DataFrame:
    """Inner join of centres and points at most ``radius_m`` great-circle metres apart.

    Column names of the two sides must not clash. Rows with a NULL coordinate on
    either side match nothing.
    """
    cell = cell_deg or _cell_size_for(radius_m)
    cx_name, cy_name = centre_xy
    px_name, py_name = point_xy
    c = centres.where(F.col(cx_name).isNotNull() & F.col(cy_name).isNotNull()).withColumn(
        "_cell", F.explode(circle_cells(F.col(cx_name), F.col(cy_name), radius_m, cell))
    )
    c = c.select("*", F.col("_cell.cx").alias("_cx"), F.col("_cell.cy").alias("_cy")).drop("_cell")
    pcx, pcy = point_cell(F.col(px_name), F.col(py_name), cell)
    p = points.where(F.col(px_name).isNotNull() & F.col(py_name).isNotNull()).select(
        "*", pcx.alias("_cx"), pcy.alias("_cy")
    )
    joined = c.join(p, on=["_cx", "_cy"], how="inner").drop("_cx", "_cy")
    dist = haversine_m(F.col(cx_name), F.col(cy_name), F.col(px_name), F.col(py_name))
    return joined.withColumn(distance_col, dist).where(F.col(distance_col) <= F.lit(radius_m))


def _unit_vector(lng: Column, lat: Column) -> list[Column]:
    """The point on the unit sphere as x, y and z."""
    across = F.cos(F.radians(lat))
    return [across * F.cos(F.radians(lng)), across * F.sin(F.radians(lng)), F.sin(F.radians(lat))]


def _cube(level: int) -> Column:
    """The cube that holds a target on one level, out of its three leaf numbers."""
    x, y, z = (F.shiftright(f"_i{axis}", LEAF_LEVEL - level) for axis in range(3))
    return F.shiftleft(x, 2 * LEAF_LEVEL + 2) + F.shiftleft(y, LEAF_LEVEL + 1) + z


def nearest_candidates(queries: DataFrame, targets: DataFrame, query_key: str) -> DataFrame:
    """Each query with the leaf cubes that may hold its nearest target.

    ``queries`` and ``targets`` have their unit vector in ``_v0``-``_v2``, targets their leaf
    numbers in ``_i0``-``_i2`` too. Level by level, a query keeps the cubes whose least possible
    distance is within the best distance that some cube guarantees.
    """
    found = queries.withColumn("_cube", F.lit(0).cast("bigint"))
    for level in range(LEVEL_STEP, LEAF_LEVEL + 1, LEVEL_STEP):
        boxes = targets.groupBy(_cube(level - LEVEL_STEP).alias("_cube"), _cube(level).alias("_inner")).agg(
            *(F.min(f"_v{axis}").alias(f"_low{axis}") for axis in range(3)),
            *(F.max(f"_v{axis}").alias(f"_high{axis}") for axis in range(3)),
        )
        # The first level has at most 512 cubes, and all queries start from one cube.
        boxes = F.broadcast(boxes) if level == LEVEL_STEP else boxes
        least = greatest = F.lit(0.0)
        for axis in range(3):
            v, low, high = F.col(f"_v{axis}"), F.col(f"_low{axis}"), F.col(f"_high{axis}")
            least += F.pow(F.greatest(low - v, v - high, F.lit(0.0)), 2)
            greatest += F.pow(F.greatest(high - v, v - low), 2)
        reach = F.min(F.sqrt(greatest)).over(Window.partitionBy(query_key))
        found = (
            found.join(boxes, "_cube")
            .select(*queries.columns, F.col("_inner").alias("_cube"), F.sqrt(least).alias("_least"), reach.alias("_reach"))
            .where(F.col("_least") <= F.col("_reach") + ROUNDING)
            .drop("_least", "_reach")
        )
    return found


def nearest(
    queries: DataFrame,
    targets: DataFrame,
    query_key: str,
    query_xy: tuple[str, str],
    target_key: str,
    target_xy: tuple[str, str],
    target_payload: list[str],
) -> DataFrame:
    """For each query with coordinates, its nearest target.

    Returns ``query_key``, ``distance_m``, ``target_key`` and the payload columns.
    Equal distances go to the smaller target key, then the smaller payload. Queries
    without coordinates, or all queries when there are no targets, are absent from
    the result. ``query_key`` must be unique in ``queries``.
    """
    checkpoint_root(queries.sparkSession)
    (qx, qy), (tx, ty) = query_xy, target_xy
    # Of targets at one place only the first can win, so a crowded place counts once.
    places = (
        targets.where(F.col(tx).isNotNull() & F.col(ty).isNotNull())
        .groupBy(F.col(tx).alias("_tx"), F.col(ty).alias("_ty"))
        .agg(F.min(F.struct(target_key, *target_payload)).alias("_target"))
        .select("*", *(v.alias(f"_v{axis}") for axis, v in enumerate(_unit_vector(F.col("_tx"), F.col("_ty")))))
    )
    last = 2**LEAF_LEVEL - 1
    leaf = lambda axis: F.least(F.floor((F.col(f"_v{axis}") + 1.0) * 2.0 ** (LEAF_LEVEL - 1)), F.lit(last).cast("bigint"))
    # Every level reads the targets: build them once.
    places = places.select("*", *(leaf(axis).alias(f"_i{axis}") for axis in range(3))).checkpoint()
    searching = queries.where(F.col(qx).isNotNull() & F.col(qy).isNotNull()).select(
        query_key, F.col(qx).alias("_qx"), F.col(qy).alias("_qy"),
        *(v.alias(f"_v{axis}") for axis, v in enumerate(_unit_vector(F.col(qx), F.col(qy)))),
    )
    near = nearest_candidates(searching, places, query_key).drop("_v0", "_v1", "_v2")
    pairs = near.join(places.select(_cube(LEAF_LEVEL).alias("_cube"), "_tx", "_ty", "_target"), "_cube")
    distance = haversine_m(F.col("_qx"), F.col("_qy"), F.col("_tx"), F.col("_ty"))
    best = pairs.groupBy(query_key).agg(F.min(F.struct(distance.alias("distance_m"), "_target")).alias("_best"))
    return best.select(query_key, "_best.distance_m", "_best._target.*")


def _box_level(box: Column, cell_deg: float) -> Column:
    """The finest grid level on which a box spans about eight cells a side at most."""
    extent = F.greatest(box["max_lng"] - box["min_lng"], box["max_lat"] - box["min_lat"])
    level = F.ceil(F.log(F.least(extent, F.lit(2 * GRID_LIMIT_DEG)) / (8 * cell_deg)) / math.log(8))
    return F.greatest(F.coalesce(level, F.lit(0)), F.lit(0)).cast("int")


def _top_level(cell_deg: float) -> int:
    return max(0, math.ceil(math.log(2 * GRID_LIMIT_DEG / (8 * cell_deg)) / math.log(8)))


def _grid_cell(lng: Column, lat: Column, level: Column, cell_deg: float) -> Column:
    size = F.lit(cell_deg) * F.pow(F.lit(8.0), level)
    return F.struct(level.alias("level"), F.floor(lng / size).alias("cx"), F.floor(lat / size).alias("cy"))


def _box_cells(box: Column, level: Column, cell_deg: float) -> Column:
    """All cells of one grid level that a box touches."""
    inside = lambda v: F.greatest(F.least(v, F.lit(GRID_LIMIT_DEG)), F.lit(-GRID_LIMIT_DEG))
    low = _grid_cell(inside(box["min_lng"]), inside(box["min_lat"]), level, cell_deg)
    high = _grid_cell(inside(box["max_lng"]), inside(box["max_lat"]), level, cell_deg)
    column = lambda x: F.transform(F.sequence(low["cy"], high["cy"]), lambda y: F.struct(level.alias("level"), x.alias("cx"), y.alias("cy")))
    return F.flatten(F.transform(F.sequence(low["cx"], high["cx"]), column))


def box_pairs(boxes: DataFrame, key: str, box: str, cell_deg: float = 0.01) -> DataFrame:
    """Pairs of keys (``a`` < ``b``) whose boxes share a grid cell: candidates for an exact test.

    A box is listed in the cells of its own level and, as a partner for larger boxes, in those
    of every coarser level."""
    level = _box_level(F.col(box), cell_deg)
    own = boxes.select(F.col(key).alias("_k1"), F.explode(_box_cells(F.col(box), level, cell_deg)).alias("_cell"))
    levels = boxes.select(key, box, F.explode(F.sequence(level, F.lit(_top_level(cell_deg)))).alias("_level"))
    up = levels.select(F.col(key).alias("_k2"), F.explode(_box_cells(F.col(box), F.col("_level"), cell_deg)).alias("_cell"))
    pairs = own.join(up, "_cell").where("_k1 <> _k2")
    return pairs.select(F.least("_k1", "_k2").alias("a"), F.greatest("_k1", "_k2").alias("b")).distinct()


def zone_cover(shapes: DataFrame, key: str, geom: str, cell_deg: float = 0.01) -> DataFrame:
    """The grid cells of each zone's bounding box.

    Returns ``key``, ``_cell``, ``_inside`` and ``_edges``. ``_inside`` is true or false where the
    whole cell lies inside or outside the zone, and NULL where an edge runs through it. ``_edges``
    are the zone's edges that a point of such a cell needs for an exact test.
    """
    box = geometry_bbox(F.col(geom))
    drawn = shapes.select(key, geometry_edges(F.col(geom)).alias("_all"), _box_cells(box, _box_level(box, cell_deg), cell_deg).alias("_cells"))
    size = F.lit(cell_deg) * F.pow(F.lit(8.0), F.col("_cell.level"))
    placed = drawn.select(key, "_all", F.explode("_cells").alias("_cell")).select(
        key, "_all", "_cell", size.alias("_size"), (F.col("_cell.cx") * size).alias("_x"), (F.col("_cell.cy") * size).alias("_y"))
    low, high = F.col("_y") - EDGE_MARGIN_DEG, F.col("_y") + F.col("_size") + EDGE_MARGIN_DEG
    needed = lambda e: (
        (F.greatest(e["ay"], e["by"]) >= low) & (F.least(e["ay"], e["by"]) <= high)
        & (F.greatest(e["ax"], e["bx"]) >= F.col("_x") - EDGE_MARGIN_DEG))
    near = placed.withColumn("_edges", F.transform("_all", lambda p: F.transform(p, lambda r: F.filter(r, needed)))).drop("_all")

    half = F.col("_size") / 2
    x, y = F.col("_x") + half, F.col("_y") + half
    crossed = F.exists(F.flatten(F.flatten("_edges")), lambda e: edge_meets_square(e, x, y, half + EDGE_MARGIN_DEG))
    return near.select(
        key, "_cell", F.when(~crossed, edges_contain(F.col("_edges"), x, y)).alias("_inside"), "_edges")


def zone_matches(
    points: DataFrame,
    zones: DataFrame,
    point_xy: tuple[str, str],
    geom_col: str = "geom",
    zone_cols: list[str] | None = None,
    cell_deg: float = 0.01,
) -> DataFrame:
    """Pairs of distinct points and zone rows whose geometry strictly contains the
    point (holes and edges outside).

    ``points`` should hold distinct coordinates: the test runs once per distinct
    (point, geometry) pair, and callers attach their own rows afterwards. Zone rows
    that share a geometry are tested once and fanned out after the test.
    """
    px, py = (F.col(c) for c in point_xy)
    zone_cols = zone_cols or [c for c in zones.columns if c != geom_col]
    shape = F.sha2(F.to_json(geom_col).cast("binary"), 256).alias("_shape")
    drawn = zones.where(F.col(geom_col).isNotNull())
    cover = zone_cover(drawn.select(shape, F.col(geom_col).alias("_geom")).dropDuplicates(["_shape"]), "_shape", "_geom", cell_deg)
    # Zones lie on the grid level of their size; points look them up on every level.
    levels = F.sequence(F.lit(0), F.lit(_top_level(cell_deg)))
    pts = points.where(px.isNotNull() & py.isNotNull() & ~F.isnan(px) & ~F.isnan(py)).select(
        "*", F.explode(F.transform(levels, lambda level: _grid_cell(px, py, level, cell_deg))).alias("_cell")
    )
    inside = F.coalesce("_inside", edges_contain(F.col("_edges"), px, py))
    hits = pts.join(cover, "_cell").where(inside).select(*points.columns, "_shape")
    return hits.join(drawn.select(*zone_cols, shape), "_shape").drop("_shape")


def left_zone_join(
    rows: DataFrame,
    point_xy: tuple[str, str],
    zones: DataFrame,
    zone_cols: list[str],
    geom_col: str = "geom",
    cell_deg: float = 0.01,
) -> DataFrame:
    """Each row with every zone row whose geometry strictly contains its point;
    rows in no zone (or without a point) keep one row with NULL zone columns.

    The containment test runs on distinct points, so a garage with millions of
    snapshots is tested once; the fan-out to rows is an equi-join on the point.
    """
    px, py = point_xy
    pts = rows.select(F.col(px).alias("_zj_x"), F.col(py).alias("_zj_y")).where(
        F.col("_zj_x").isNotNull() & F.col("_zj_y").isNotNull()
    ).distinct()
    zone_side = zones.select(*[F.col(c).alias(f"_z_{c}") for c in zone_cols], F.col(geom_col))
    hits = zone_matches(pts, zone_side, ("_zj_x", "_zj_y"), geom_col, [f"_z_{c}" for c in zone_cols], cell_deg)
    joined = rows.join(hits, (rows[px] == hits["_zj_x"]) & (rows[py] == hits["_zj_y"]), "left")
    return joined.select(*rows.columns, *[F.col(f"_z_{c}").alias(c) for c in zone_cols])
