"""Merges that keep tables current as batches arrive: the garage fact, the current
place dimension and a versioned garage history.

Parquet tables have no in-place MERGE, so each merge is copy-on-write. The tables are
stored in parts, by scrape day or by key, and only the parts that a batch touches are
reduced together with it and written anew. Every reduction is a ``max``/``min`` over a total
order, which is commutative, associative and idempotent: batch order and split
do not matter, and merging a batch twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.sequence import with_previous
from kerbside.plans.script_set import fact_garages
from kerbside.sources.parts import PART, SLICE, PartedTable, day_part, key_part
from kerbside.sources.sinks import LayerStore

FACT_KEY = ["location_id", "scrape_datetime_cet", "parking_from_cet", "parking_to_cet"]
FACT_COLUMNS = [
    "location_id",
    "scrape_datetime_cet",
    "parking_from_cet",
    "parking_to_cet",
    "price_cost",
    "parking_duration_hours",
    "hourly_price",
    "available_spaces",
    "total_spaces",
    "utilization_rate",
]


def fact_batch(stg_v1_batch: DataFrame) -> DataFrame:
    """Staged snapshots with a key and a scrape time, in garage-fact form."""
    rows = stg_v1_batch.where(F.col("location_id").isNotNull() & F.col("scrape_datetime_cet").isNotNull())
    return fact_garages(rows)


def reduce_fact(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per key: greatest available spaces, then cost, then total spaces
    (NULL lowest), remaining columns breaking ties. ``within`` names columns that are equal
    in all rows of a key; they are kept."""
    rest = [c for c in FACT_COLUMNS if c not in FACT_KEY]
    order = F.struct(
        F.col("available_spaces").alias("_o1"),
        F.col("price_cost").alias("_o2"),
        F.col("total_spaces").alias("_o3"),
        F.struct(*[F.col(c) for c in rest]).alias("row"),
    )
    best = rows.groupBy(*within, *FACT_KEY).agg(F.max(order).alias("_b"))
    return best.select(*within, *FACT_KEY, *[F.col(f"_b.row.{c}").alias(c) for c in rest]).select(*FACT_COLUMNS, *within)


def merge_into_fact(store: LayerStore, batch: DataFrame, layer: str = "dwh", name: str = "merged_fact_garages") -> DataFrame:
    """Upsert a batch of fact rows: matching keys updated, new keys inserted. Other days stay as they are."""
    return PartedTable(store, layer, name, day_part("scrape_datetime_cet")).merge(batch.select(*FACT_COLUMNS), lambda rows: reduce_fact(rows, [PART, SLICE]), "location_id")


PLACE_COLUMNS = ["place_id", "name", "address", "lat", "lng", "types", "rating", "user_ratings_total", "google_maps_url", "fetched_at"]


def reduce_places(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Current state per place: the newest fetch (then most reviews), and the first
    fetch time ever seen. ``within`` names columns that are equal in all rows of a place; they are kept."""
    attrs = [c for c in PLACE_COLUMNS if c not in ("place_id", "fetched_at", "user_ratings_total")]
    order = F.struct(F.col("fetched_at"), F.col("user_ratings_total"), *[F.col(c) for c in attrs])
    best = rows.groupBy(*within, "place_id").agg(F.max(order).alias("_b"), F.min("first_fetched_at").alias("first_fetched_at"))
    return best.select(
        "place_id", *[F.col(f"_b.{c}").alias(c) for c in PLACE_COLUMNS if c != "place_id"], "first_fetched_at", *within
    ).select(*PLACE_COLUMNS, "first_fetched_at", *within)


def upsert_place_dimension(
    store: LayerStore, batch: DataFrame, layer: str = "dwh", name: str = "place_dimension"
) -> DataFrame:
    """Merge a batch of raw fetches into the current-state place dimension."""
    rows = batch.select(*PLACE_COLUMNS, F.col("fetched_at").alias("first_fetched_at"))
    return PartedTable(store, layer, name, key_part("place_id")).merge(rows, lambda found: reduce_places(found, [PART, SLICE]), "place_id")


TUPLE = ["name", "city", "country", "latitude", "longitude"]


def history_versions(observations: DataFrame) -> DataFrame:
    """Versions of each garage's (name, city, country, position) from its snapshots.

    A version starts at a garage's first snapshot and wherever the tuple differs
    from the previous snapshot's (NULLs equal). Only version starts are numbered
    with a window, so the window never sees a garage's whole snapshot history.
    """
    rows = observations.select("location_id", "scrape_datetime_cet", *TUPLE).distinct()
    seq = with_previous(rows, ["location_id"], ["scrape_datetime_cet", *TUPLE], TUPLE)
    same = F.lit(True)
    for c in TUPLE:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    starts = seq.where(F.col("_prev").isNull() | ~same).drop("_prev")
    w = Window.partitionBy("location_id").orderBy(
        F.col("scrape_datetime_cet"), *[F.col(c).asc_nulls_first() for c in TUPLE]
    )
    versions = starts.select(
        "location_id",
        F.row_number().over(w).cast("bigint").alias("version"),
        *TUPLE,
        F.col("scrape_datetime_cet").alias("valid_from"),
        F.lead("scrape_datetime_cet").over(w).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull() & (F.col("version") == F.max("version").over(Window.partitionBy("location_id"))))


def garage_history(stg: DataFrame) -> DataFrame:
    """Versioned history of every garage from its staged snapshots."""
    return history_versions(stg.where(F.col("scrape_datetime_cet").isNotNull()))


def merge_history(store: LayerStore, stg_batch: DataFrame, layer: str = "dwh", name: str = "garage_history") -> DataFrame:
    """Merge a batch of staged snapshots into the history table.

    The distinct observations behind the history are kept beside it. The history of the
    parts that get new ones is rebuilt from them, which closes the current version where
    the tuple changed and opens the next. A rerun adds no observation and writes nothing.
    """
    obs = stg_batch.where(F.col("scrape_datetime_cet").isNotNull()).select("location_id", "scrape_datetime_cet", *TUPLE)
    part = key_part("location_id")
    seen, versions = PartedTable(store, layer, f"{name}_observations", part), PartedTable(store, layer, name, part)
    parts = []
    if seen.exists():
        parts = seen.parts_of(obs.subtract(seen.rows()))
        if not parts:
            return versions.rows()
        obs = seen.rows(parts).unionByName(obs.where(part.isin(parts)))
    # The observations come last: if a merge breaks off, the next one finds them missing and starts again.
    history = versions.replace(history_versions(obs.distinct()), parts)
    seen.replace(obs.distinct(), parts)
    return history
