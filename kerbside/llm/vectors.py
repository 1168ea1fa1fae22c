"""Near-duplicate embeddings by counting collisions in one-dimensional projections.

A vector is projected onto many random directions. Two vectors collide on a direction when
one lies in the window around the other there. Close pairs collide on most directions, so
only pairs with enough collisions are verified by their exact cosine. Window and least
count are set so that a pair at the threshold passes with probability ``PASSES``.

To meet only likely partners, vectors are first dealt into cells by the sides they take on
a few directions, in as many tables as a pair at the threshold needs to share a cell with
probability ``MEETS``. A pair is judged in the first table where it shares a cell, so
nothing has to be sorted out later. Equal vectors are one row with a weight. Cells with
more than ``CELL_ROWS`` rows are compared block by block in several tasks.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import whole_groups
from kerbside.operators.components import connected_components
from kerbside.session import checkpoint_root

LEAST_COSINE = 0.9
MEETS, PASSES = 0.998, 0.9995
#: Directions on which collisions are counted.
DIRECTIONS = 32
CELL_ROWS = 2048
SEED = 8


def table_plan(rows: int, cosine: float) -> tuple[int, int]:
    """(directions per table, tables): cells of some 50 unrelated vectors, shared often enough."""
    sides = max(2, math.ceil(math.log2(max(rows, 1) / 50)))
    same_side = 1 - math.acos(cosine) / math.pi
    return sides, math.ceil(math.log(1 - MEETS) / math.log(1 - same_side**sides))


def least_collisions(cosine: float) -> int:
    """Collisions that a pair at the threshold reaches with probability ``PASSES``, in a window of its distance."""
    p = 2 * NormalDist().cdf(1) - 1
    below = 0.0
    for n in range(DIRECTIONS + 1):
        below += math.comb(DIRECTIONS, n) * p**n * (1 - p) ** (DIRECTIONS - n)
        if below > 1 - PASSES:
            return n
    return DIRECTIONS


@lru_cache(maxsize=8)
def _directions(size: int, count: int, purpose: int) -> np.ndarray:
    return np.random.default_rng([SEED, size, purpose]).standard_normal((size, count))


def cells(unit: np.ndarray, sides: int, tables: int) -> np.ndarray:
    """Cell of each unit vector in each table."""
    side = unit @ _directions(unit.shape[1], sides * tables, 0) > 0
    return side.reshape(len(unit), tables, sides) @ (1 << np.arange(sides, dtype=np.int64))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rows(column: pa.ListArray, first: int, last: int) -> np.ndarray:
    """Rows ``first`` to ``last`` of a list column whose lists have one length there."""
    part = column.slice(first, last - first)
    return part.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(last - first, -1)


def linked_pairs(unit: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows, one of ``left`` and one of ``right``, with enough collisions and cosine."""
    window = math.sqrt(2 - 2 * cosine)
    spots = (unit @ _directions(unit.shape[1], DIRECTIONS, 1)).astype(np.float32)
    count = np.zeros((len(left), len(right)), dtype=np.uint8)
    for line in spots.T:
        count += np.abs(line[left][:, None] - line[right][None, :]) <= window
    a, b = np.nonzero(count >= least_collisions(cosine))
    a, b = left[a], right[b]
    keep = np.zeros(len(a), dtype=bool)
    for i in range(0, len(a), 100_000):
        part = slice(i, i + 100_000)
        keep[part] = np.einsum("ij,ij->i", unit[a[part]], unit[b[part]]) >= cosine
    return a[keep], b[keep]


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least row that each of ``n`` rows reaches through the pairs."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (before == root).all():
            return root


def vector_links(distinct: DataFrame, sides: int, tables: int, cosine: float = LEAST_COSINE) -> DataFrame:
    """Links among ``distinct`` (id, weight, embedding, cells).

    Returns rows (id, linked_to, n): following ``linked_to`` connects all that is linked, and the sum of n over an
    id's rows is the weight of all vectors linked to it directly.
    """
    dealt = distinct.select("id", "weight", "embedding", F.size("embedding").alias("dim"), F.posexplode("cells").alias("table", "cell"))
    key = ["dim", "table", "cell"]
    large = dealt.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("blocks")).where("blocks > 1")
    dealt = dealt.join(large, key, "left").withColumn("block", F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))))
    partner = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = dealt.withColumn("other", partner).select(
        *key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "weight", "embedding")
    key += ["low", "high"]
    id_type = distinct.schema["id"].dataType.simpleString()

    def run(batches):
        for rows in whole_groups(batches, key, 20_000):
            rows = rows.combine_chunks()
            columns = {name: rows.column(name).to_numpy() for name in (*key, "block", "weight")}
            new = np.logical_or.reduce([np.diff(columns[name]) != 0 for name in key])
            cuts = [0, *(np.flatnonzero(new) + 1).tolist(), rows.num_rows]
            vectors, ids = rows.column("embedding").chunk(0), rows.column("id").chunk(0)
            for first, last in zip(cuts, cuts[1:]):
                if last - first < 2:
                    continue
                unit = _unit(_rows(vectors, first, last))
                block, low, high = columns["block"][first:last], columns["low"][first], columns["high"][first]
                a, b = linked_pairs(unit, np.flatnonzero(block == low), np.flatnonzero(block == high), cosine)
                if low == high:
                    a, b = a[a < b], b[a < b]
                some = np.unique(np.concatenate([a, b]))
                if len(some):
                    met = np.zeros((last - first, tables), dtype=np.int64)
                    met[some] = cells(unit[some], sides, tables)
                    seen = np.zeros(len(a), dtype=bool)
                    for t in range(columns["table"][first]):
                        seen |= met[a, t] == met[b, t]
                    a, b = a[~seen], b[~seen]
                if not len(a):
                    continue
                weight = columns["weight"][first:last]
                n = np.bincount(a, weight[b], last - first) + np.bincount(b, weight[a], last - first)
                root, rows_with = _forest(last - first, a, b), np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(first + rows_with)), ids.take(pa.array(first + root[rows_with])), pa.array(n[rows_with].astype(np.int64))],
                    ["id", "linked_to", "n"])

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, f"id {id_type}, linked_to {id_type}, n bigint")


def _with_cells(distinct: DataFrame, sides: int, tables: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            vectors = batch.column("embedding")
            found: list = [None] * batch.num_rows
            length = vectors.value_lengths().to_numpy()
            for size in np.unique(length):
                at = np.flatnonzero(length == size)
                part = vectors.take(pa.array(at))
                for i, c in zip(at, cells(_unit(_rows(part, 0, len(at))), sides, tables)):
                    found[i] = c
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    return distinct.mapInArrow(run, f"{fields}, cells array<bigint>")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """Links and groups of vectors (vec_id, embedding) with at least this cosine.

    Returns a row for each input row: vec_id, n_links (other rows linked directly) and component_id
    (least vec_id reachable by links). Vectors that are NULL, empty, zero or hold NULL or non-finite numbers link
    with nothing, and neither do vectors of different length. Other columns are not read.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")).checkpoint()
    sides, tables = table_plan(distinct.count(), cosine)
    links = vector_links(_with_cells(distinct, sides, tables).checkpoint(), sides, tables, cosine).checkpoint()
    groups = connected_components(links.select("id", "linked_to"))
    linked = links.groupBy("id").agg(F.sum("n").alias("others"))
    known = distinct.join(linked, "id", "left").join(groups, distinct["id"] == groups["node"], "left").select(
        "embedding", (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.where(usable).join(known, "embedding").select("vec_id", "n_links", "component_id")
    return out.unionByName(rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links, group and keep mark of every embedding: the first of each group stays."""
    found = near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
