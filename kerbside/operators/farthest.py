"""The farthest pair of each group of points on the globe, without comparing all pairs.

Seen from the centre of the globe, great circles are straight lines. So the points of a group that
can be farthest apart are the corners of its convex outline, as long as the whole group lies within a
quarter of the globe. Outlines are taken of bounded pieces first and then of their corners together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import geo

#: Points whose outline is taken in one go.
PIECE_POINTS = 20_000
_BLOCK = 4_000_000


def _unit_vectors(points: pd.DataFrame) -> np.ndarray:
    lat, lng = np.radians(points["latitude"].to_numpy()), np.radians(points["longitude"].to_numpy())
    return np.column_stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])


def outline(vectors: np.ndarray) -> np.ndarray:
    """Places of the corners of the convex outline of unit vectors that lie within a quarter of the globe."""
    if len(vectors) < 4:
        return np.arange(len(vectors))
    centre = vectors.mean(axis=0)
    centre /= np.linalg.norm(centre)
    right = np.cross(centre, np.eye(3)[np.abs(centre).argmin()])
    right /= np.linalg.norm(right)
    depth = vectors @ centre
    flat = np.column_stack([vectors @ right, vectors @ np.cross(centre, right)]) / depth[:, None]
    order = np.lexsort((flat[:, 1], flat[:, 0])).tolist()
    x, y = flat[:, 0].tolist(), flat[:, 1].tolist()
    corners: set[int] = set()
    for side in (order, order[::-1]):
        chain: list[int] = []
        for p in side:
            while len(chain) > 1:
                a, b = chain[-2], chain[-1]
                if (x[b] - x[a]) * (y[p] - y[a]) - (y[b] - y[a]) * (x[p] - x[a]) > 0:
                    break
                chain.pop()  # b lies on the line from a to p, or inside
            chain.append(p)
        corners.update(chain)
    return np.array(sorted(corners))


def farthest_pair(vectors: np.ndarray) -> tuple[int, int]:
    """Places of two vectors as far apart as any, from all pairs a block at a time."""
    best, pair = -1.0, (0, 0)
    rows = max(1, _BLOCK // len(vectors))
    for first in range(0, len(vectors), rows):
        apart = sum((vectors[first : first + rows, None, axis] - vectors[None, :, axis]) ** 2 for axis in range(3))
        a, b = np.unravel_index(apart.argmax(), apart.shape)
        if apart[a, b] > best:
            best, pair = apart[a, b], (first + int(a), int(b))
    return pair


def greatest_distances(points: DataFrame, key: str) -> DataFrame:
    """For each ``key`` with two or more distinct points: their number and the greatest distance between two, in metres.

    ``points`` has latitude and longitude in degrees; rows with a NULL are left out and repeated ones count once. A group
    spread over more than a quarter of the globe has no outline: all of its points are compared, in one task.
    """
    filled = points.where(F.col(key).isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    places = filled.select(key, "latitude", "longitude").distinct()
    lat, lng = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    # The diagonal of the box around the points: no two of them are farther apart.
    box = sum(F.pow(F.max(axis) - F.min(axis), 2) for axis in axes)
    groups = places.groupBy(key).agg(F.count(F.lit(1)).alias("n"), (box > 2).alias("wide")).where("n > 1")

    piece = F.pmod(F.xxhash64("latitude", "longitude"), F.ceil(F.col("n") / PIECE_POINTS)).alias("piece")
    dealt = places.join(groups, key).select(key, "latitude", "longitude", "n", "wide", piece)

    def corners(group: pd.DataFrame) -> pd.DataFrame:
        return group if group["wide"].iat[0] else group.iloc[outline(_unit_vectors(group))]

    def ends(group: pd.DataFrame) -> pd.DataFrame:
        group = corners(group)
        a, b = (group.iloc[i] for i in farthest_pair(_unit_vectors(group)))
        return pd.DataFrame({key: [a[key]], "n": [a["n"]], "a_lat": [a["latitude"]], "a_lng": [a["longitude"]], "b_lat": [b["latitude"]], "b_lng": [b["longitude"]]})

    kind = places.schema[key].dataType.simpleString()
    outer = dealt.groupBy(key, "piece").applyInPandas(corners, dealt.schema)
    pairs = outer.groupBy(key).applyInPandas(ends, f"`{key}` {kind}, n bigint, a_lat double, a_lng double, b_lat double, b_lng double")
    return pairs.select(key, "n", geo.haversine_m(F.col("a_lng"), F.col("a_lat"), F.col("b_lng"), F.col("b_lat")).alias("metres"))
