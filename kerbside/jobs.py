"""Runnable jobs: each reads the raw inputs of a source folder with their declared
schemas, builds one table and, where the table belongs to a layer, publishes it
there (a whole, atomic replacement) and returns the stored table.

Every job has the signature ``job(spark, source_dir, **options) -> DataFrame`` so a
scheduler, a notebook or a command line can run it the same way. Upstream tables
are built inside the same plan; ``refresh_*`` jobs instead publish each layer and
read it back, which cuts the lineage between layers.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.plans import (
    analytics,
    approx,
    audits,
    capture,
    charging,
    clusters,
    coverage,
    forecast,
    history,
    model_set,
    prospects,
    quality_suites,
    reach,
    recapture,
    script_set,
    tariff_windows,
    zones,
)
from kerbside.functions import labels
from kerbside.operators.quality import check_unique_combination
from kerbside.session import prepare_session
from kerbside.sources import schemas
from kerbside.sources.parts import PartedTable, day_part
from kerbside.sources.readers import RawTables, read_typed, scan_har_files
from kerbside.sources.sinks import LayerStore, RunRecord, files_digest, write_ndjson
from kerbside.streaming import streams


log = logging.getLogger(__name__)

#: Tables that a refresh builds at the same time.
STEPS_AT_ONCE = 4


class Build:
    """Lazily built tables of one source folder, shared by the jobs below."""

    def __init__(self, spark: SparkSession, source_dir: str):
        prepare_session(spark)
        self.spark = spark
        self.raw = RawTables(spark, source_dir)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, make) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    # Model set
    def stage_garages(self):
        return self._get("stage_garages", lambda: model_set.stage_garages(self.raw.garages))

    def stage_places(self):
        return self._get("stage_places", lambda: model_set.stage_places(self.raw.places))

    def stage_tariffs(self):
        return self._get("stage_tariffs", lambda: model_set.stage_tariffs(self.raw.tariffs))

    def dim_location(self):
        return self._get("dim_location", lambda: model_set.dim_location(self.stage_garages(), self.stage_places()))

    def fact_location(self):
        return self._get("fact_location", lambda: model_set.fact_location(self.stage_garages(), self.stage_places()))

    # Marts that join the location tables to one kind of location read only that kind's inputs.
    def garage_dim(self):
        return self._get("garage_dim", lambda: model_set.dim_location(self.stage_garages(), self.stage_places().where("false")))

    def garage_facts(self):
        return self._get("garage_facts", lambda: model_set.fact_location(self.stage_garages(), self.stage_places().where("false")))

    def place_facts(self):
        return self._get("place_facts", lambda: model_set.fact_location(self.stage_garages().where("false"), self.stage_places()))

    def price_trend(self):
        # A narrow scan of packed files looks small enough to broadcast, however many snapshots it holds.
        return self._get("price_trend", lambda: model_set.mart_price_trend(self.garage_dim(), self.garage_facts().hint("merge")))

    def fact_tariffs(self):
        return self._get("fact_tariffs", lambda: model_set.fact_tariffs(self.stage_tariffs()))

    # Script set
    def stage_garages_v1(self):
        return self._get("stage_garages_v1", lambda: script_set.stage_garages_v1(self.raw.garages))

    def stage_parking_candidates(self):
        return self._get("stage_parking_candidates", lambda: script_set.stage_parking_candidates(self.raw.places))

    def dim_garages(self):
        return self._get("dim_garages", lambda: script_set.dim_garages(self.stage_garages_v1()))

    def dim_places(self):
        return self._get("dim_places", lambda: script_set.dim_places(self.stage_parking_candidates()))

    def fact_garages(self):
        return self._get("fact_garages", lambda: script_set.fact_garages(self.stage_garages_v1()))

    def fact_parking_candidates(self):
        return self._get(
            "fact_parking_candidates", lambda: script_set.fact_parking_candidates(self.stage_parking_candidates())
        )

    # Charging star
    def stage_charging(self):
        return self._get("stage_charging", lambda: charging.stage_charging(self.raw.places))


def _publish(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    return LayerStore(spark).publish(df, layer, name)


# ---- model set -------------------------------------------------------------------


def stage_garages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging garage table: flattened snapshots with key, utilization and price."""
    return _publish(spark, Build(spark, source_dir).stage_garages(), "staging", "stage_garages")


def stage_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging place table: latest fetch of each place, classified."""
    return _publish(spark, Build(spark, source_dir).stage_places(), "staging", "stage_places")


def stage_tariffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging tariff table: one row per zone, tariff and rate."""
    return _publish(spark, Build(spark, source_dir).stage_tariffs(), "staging", "stage_tariffs")


def build_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension of garages and places."""
    return _publish(spark, Build(spark, source_dir).dim_location(), "dwh", "build_dim_location")


def build_fact_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location fact: garage snapshots plus current places."""
    return _publish(spark, Build(spark, source_dir).fact_location(), "dwh", "build_fact_location")


def build_fact_tariffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tariff fact in warehouse column order."""
    return _publish(spark, Build(spark, source_dir).fact_tariffs(), "dwh", "build_fact_tariffs")


def mart_price_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Garage price against the street tariff of every zone containing it."""
    b = Build(spark, source_dir)
    df = model_set.mart_price_comparison(b.garage_dim(), b.garage_facts(), b.fact_tariffs())
    return _publish(spark, df, "datamart", "mart_price_comparison")


def mart_nearest_garage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parking places with demand tier and nearest garage."""
    b = Build(spark, source_dir)
    df = model_set.mart_nearest_garage(b.dim_location(), b.place_facts())
    return _publish(spark, df, "datamart", "mart_nearest_garage")


def mart_points_of_interest(
    spark: SparkSession, source_dir: str, day: date = model_set.POI_DAY, radius_m: float = model_set.POI_RADIUS_M
) -> DataFrame:
    """One scrape day's garages with nearby office and car-park counts, plus those places."""
    b = Build(spark, source_dir)
    df = model_set.mart_points_of_interest(b.dim_location(), b.fact_location(), day, radius_m)
    return _publish(spark, df, "datamart", "mart_points_of_interest")


def mart_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly price of every garage snapshot by parking day and hour. Repeated
    (location_id, parking_from_cet) pairs are expected to be rare: they are logged
    as a warning, never an error."""
    b = Build(spark, source_dir)
    stored = _publish(spark, b.price_trend(), "datamart", "mart_price_trend")
    repeats = check_unique_combination(stored, ["location_id", "parking_from_cet"]).count()
    if repeats:
        log.warning("mart_price_trend: %d (location_id, parking_from_cet) pairs repeat", repeats)
    return stored


# ---- script set ------------------------------------------------------------------


def stage_garages_v1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Script-set staging garages keyed by bare id."""
    return _publish(spark, Build(spark, source_dir).stage_garages_v1(), "staging", "stage_garages_v1")


def stage_tariffs_v1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Script-set staging tariffs: whole rate texts only, entries without one kept."""
    shapes = model_set.zone_geometries(Build(spark, source_dir).raw.tariffs)
    rows = model_set.tariff_rows(shapes, labels.parse_whole_rate, keep_missing=True).drop("_rate_text", "_periods")
    return _publish(spark, rows, "staging", "stage_tariffs_v1")


def stage_parking_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every parking fetch scored and cut into five demand buckets."""
    return _publish(spark, Build(spark, source_dir).stage_parking_candidates(), "staging", "stage_parking_candidates")


def build_dim_garages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Script-set garage dimension: latest attributes of each garage, first and last day seen."""
    return _publish(spark, Build(spark, source_dir).dim_garages(), "dwh", "build_dim_garages")


def build_dim_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Script-set place dimension: one row per attribute version of a parking place."""
    return _publish(spark, Build(spark, source_dir).dim_places(), "dwh", "build_dim_places")


def build_fact_garages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Script-set garage fact: every staged snapshot with a recomputed, unrounded hourly price."""
    return _publish(spark, Build(spark, source_dir).fact_garages(), "dwh", "build_fact_garages")


def build_fact_parking_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Script-set demand fact: rating, reviews, score and category of every parking fetch."""
    return _publish(spark, Build(spark, source_dir).fact_parking_candidates(), "dwh", "build_fact_parking_candidates")


def mart_price_comparison_v1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Script-set price comparison: latest snapshot per garage against every containing zone tariff."""
    b = Build(spark, source_dir)
    df = script_set.mart_price_comparison_v1(b.dim_garages(), b.fact_garages(), b.fact_tariffs())
    return _publish(spark, df, "datamart", "mart_price_comparison_v1")


def mart_nearest_garage_v1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Script-set nearest garage: each parking candidate place with quintile demand and nearest garage."""
    b = Build(spark, source_dir)
    df = script_set.mart_nearest_garage_v1(b.dim_garages(), b.dim_places(), b.fact_parking_candidates())
    return _publish(spark, df, "datamart", "mart_nearest_garage_v1")


def garage_zone_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every snapshot against every containing zone's tariff with a price band."""
    b = Build(spark, source_dir)
    df = script_set.garage_zone_prices(b.stage_garages_v1(), b.stage_tariffs())
    return _publish(spark, df, "staging", "garage_zone_prices")


# ---- charging star ---------------------------------------------------------------

CHARGING_DB = "charging"


def _recreate(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return LayerStore(spark).recreate(df, CHARGING_DB, name)


def stage_charging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charging-star staging: latest fetch of each place (ties kept) with brand and fetch day."""
    return _publish(spark, Build(spark, source_dir).stage_charging(), "staging", "stage_charging")


def build_fact_charging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charging-star fact: rating measures of each latest fetch; dropped and recreated."""
    df = charging.fact_charging(Build(spark, source_dir).stage_charging())
    return _recreate(spark, df, "build_fact_charging")


def build_dim_charging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charging-star dimension: descriptive attributes of each latest fetch; dropped and recreated."""
    df = charging.dim_charging(Build(spark, source_dir).stage_charging())
    return _recreate(spark, df, "build_dim_charging")


def mart_charging_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charging-star summary per search keyword; dropped and recreated."""
    stg = Build(spark, source_dir).stage_charging()
    df = charging.mart_charging_summary(charging.dim_charging(stg), charging.fact_charging(stg))
    return _recreate(spark, df, "mart_charging_summary")


# ---- raw loads, exports and captures ---------------------------------------------

RAW_DESCRIPTIONS = {
    "raw_garages": "Garage snapshots: one row per garage per scrape and priced parking window.",
    "raw_places": "Map place fetches: one row per place per fetch.",
    "raw_tariffs": "Street tariff zones with GeoJSON polygon text and ordered key/value tariffs.",
}


def _load_raw(spark: SparkSession, df: DataFrame, name: str, ddl: str, replace: bool) -> DataFrame:
    store = LayerStore(spark)
    store.create_typed("raw", name, ddl, RAW_DESCRIPTIONS[name], replace)
    return store.load(df, "raw", name, replace)


def load_raw_garages(spark: SparkSession, source_dir: str, replace: bool = True) -> DataFrame:
    """Load garage snapshot files into the typed raw garage table."""
    return _load_raw(spark, RawTables(spark, source_dir).garages, "raw_garages", schemas.RAW_GARAGES_DDL, replace)


def load_raw_places(spark: SparkSession, source_dir: str, replace: bool = True) -> DataFrame:
    """Load place fetch files into the typed raw place table."""
    return _load_raw(spark, RawTables(spark, source_dir).places, "raw_places", schemas.RAW_PLACES_DDL, replace)


def load_raw_tariffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create or replace the raw tariff table, key order of every list kept."""
    return _load_raw(spark, RawTables(spark, source_dir).tariffs, "raw_tariffs", schemas.RAW_TARIFFS_DDL, True)


def export_garages_ndjson(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write raw garages as NDJSON (explicit nulls, +01:00 times) and read the
    written records back as text fields."""
    folder = output_dir or f"{LayerStore(spark).root}/exports"
    target, rows = write_ndjson(RawTables(spark, source_dir).garages, folder)
    log.info("wrote %d rows to %s", rows, target)
    return read_typed(spark, target, schemas.RAW_GARAGES_DDL.replace(" timestamp", " string"), "json")


def extract_garage_captures(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Extract garage rows from capture entries, export them as NDJSON and append
    them to the raw garage table. Returns the extracted rows."""
    store = LayerStore(spark)
    extracted = store.publish(capture.extract_garage_captures(RawTables(spark, source_dir).har_entries), "staging", "capture_extract")
    raw_rows = capture.as_raw_garages(extracted)
    target, rows = write_ndjson(raw_rows, output_dir or f"{store.root}/captures")
    log.info("wrote %d rows to %s", rows, target)
    store.create_typed("raw", "raw_garages", schemas.RAW_GARAGES_DDL, RAW_DESCRIPTIONS["raw_garages"])
    store.load(raw_rows, "raw", "raw_garages", replace=False)
    return extracted


def extract_capture_files(spark: SparkSession, capture_dir: str, output_dir: str | None = None) -> DataFrame:
    """Extract garage rows from a folder of saved capture files and export them as NDJSON."""
    store = LayerStore(spark)
    extracted = store.publish(capture.extract_garage_captures(scan_har_files(spark, capture_dir)), "staging", "capture_file_extract")
    target, rows = write_ndjson(extracted, output_dir or f"{store.root}/captures")
    log.info("extracted %d garages to %s", rows, target)
    return extracted


def capture_entry_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per capture file: entries, usable entries, listed, dropped and kept garages."""
    return capture.capture_entry_audit(RawTables(spark, source_dir).har_entries)


# ---- audits and profiles ----------------------------------------------------------


def parking_window_audit(spark: SparkSession, source_dir: str, garage_id: str | None = None) -> DataFrame:
    """Raw and staged windows of one garage side by side (every raw row with every
    staged row of the id); by default of the first non-empty id in text order."""
    b = Build(spark, source_dir)
    if garage_id is None:
        garage_id = b.raw.garages.where(F.length("id") > 0).select(F.min("id")).first()[0] or ""
    return audits.parking_window_audit(b.raw.garages, b.stage_garages_v1(), garage_id)


def duplicate_place_fetches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fetch of a place fetched more than once, with its fetch time."""
    return audits.duplicate_place_fetches(RawTables(spark, source_dir).places)


def table_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily row counts of the staged and warehouse garage and place tables, stacked."""
    b = Build(spark, source_dir)
    return audits.table_daily_counts(
        [
            ("stage_garages", b.stage_garages(), "scrape_datetime_cet"),
            ("build_fact_garages", b.fact_garages(), "scrape_datetime_cet"),
            ("stage_places", b.stage_places(), "fetched_at"),
            ("build_fact_location", b.fact_location(), "scrape_datetime_cet"),
        ]
    )


def duplicate_dim_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location ids that occur more than once in the garage and location dimensions."""
    b = Build(spark, source_dir)
    return audits.duplicate_keys(b.dim_garages(), "location_id", "build_dim_garages").unionByName(
        audits.duplicate_keys(b.dim_location(), "location_id", "build_dim_location")
    )


def orphan_fact_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location fact rows whose location has no dimension row."""
    b = Build(spark, source_dir)
    return audits.orphan_fact_locations(b.fact_location(), b.dim_location())


def first_seen_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newly discovered garages per country and first-seen day."""
    return audits.first_seen_cohorts(Build(spark, source_dir).dim_garages())


def garage_volume_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw garage rows per country, scrape day and parking hour."""
    return audits.garage_volume_profile(RawTables(spark, source_dir).garages)


def price_comparison_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct garages of the price comparison mart per country and day."""
    b = Build(spark, source_dir)
    return audits.price_comparison_coverage(model_set.mart_price_comparison(b.garage_dim(), b.garage_facts(), b.fact_tariffs()))


def price_trend_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct garages with a price per country, parking day and hour."""
    return audits.price_trend_coverage(Build(spark, source_dir).price_trend())


def ranked_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parking hours of each country, ranked by how few of its garages have a snapshot."""
    return coverage.ranked_coverage(Build(spark, source_dir).price_trend())


def zone_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Garages in the tariff city that stand in no tariff zone."""
    b = Build(spark, source_dir)
    return coverage.zone_coverage_gaps(b.dim_location(), b.raw.tariffs)


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and garage counts per country, day and hour across raw, warehouse and mart."""
    b = Build(spark, source_dir)
    return audits.reconcile_layers(b.raw.garages, b.fact_garages().hint("merge"), b.dim_garages(), b.price_trend())


def layer_row_differences(spark: SparkSession, source_dir: str, rebuild: bool = True) -> DataFrame:
    """Garage snapshots lost or multiplied between the raw table, the stored location fact and the stored
    price trend. Without ``rebuild`` the stored tables are compared as they stand."""
    b, store = Build(spark, source_dir), LayerStore(spark)
    if rebuild:
        fact = store.publish(b.fact_location(), "dwh", "build_fact_location")
        store.publish(model_set.mart_price_trend(b.garage_dim(), fact), "datamart", "mart_price_trend")
    fact, trend = store.table("dwh", "build_fact_location"), store.table("datamart", "mart_price_trend")
    return audits.row_differences(b.raw.garages, fact, trend)


# ---- quality ----------------------------------------------------------------------


def run_model_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the model tables, run the 32 model tests on them and store the results."""
    prepare_session(spark)
    store, raw = LayerStore(spark), RawTables(spark, source_dir)
    _build_model_layers(spark, store, raw.garages, raw)
    return store.table("audit", "model_test_results")


def validate_dim_garages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the garage dimension's expectations and store the result with the run time."""
    result = quality_suites.validate_dim_garages(spark, Build(spark, source_dir).dim_garages())
    stored = _publish(spark, result.withColumn("run_time", F.current_timestamp()), "audit", "dim_garages_validation")
    return stored.drop("run_time")


# ---- analytics --------------------------------------------------------------------


def site_prospects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Car parks the operator does not run yet: demand, nearest garage, offices and street rates."""
    b = Build(spark, source_dir)
    return prospects.site_prospects(mart_nearest_garage(spark, source_dir), b.dim_location(), b.stage_tariffs())


def garage_price_vs_tariff_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each garage price against the street rates that apply during all of its parking window."""
    b = Build(spark, source_dir)
    return tariff_windows.garage_price_vs_tariff_window(b.stage_garages(), b.raw.tariffs)


def garage_hourly_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical occupancy per garage, weekday and hour of the window start."""
    return analytics.garage_hourly_utilization(Build(spark, source_dir).stage_garages())


def garage_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a garage hourly price over time, for windows of the same length."""
    return analytics.garage_price_changes(Build(spark, source_dir).stage_garages())


def city_price_position_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and day: snapshots cheaper or dearer than the cheapest street tariff."""
    b = Build(spark, source_dir)
    return analytics.city_price_position_daily(b.stage_garages(), b.stage_tariffs())


def zone_price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tariff zone: rate range and the garage snapshots and prices inside it."""
    b = Build(spark, source_dir)
    return analytics.zone_price_summary(b.stage_garages(), b.stage_tariffs())


def place_rating_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating and review count at first and last fetch of places fetched twice or more."""
    return analytics.place_rating_changes(RawTables(spark, source_dir).places)


def garage_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Garages reported at more than one position, with the greatest shift."""
    return analytics.garage_moves(Build(spark, source_dir).stage_garages())


def garage_moves_hull(spark: SparkSession, source_dir: str) -> DataFrame:
    """Garages reported at more than one position, however many, with the greatest shift."""
    return analytics.garage_moves_hull(Build(spark, source_dir).stage_garages())


def price_outlier_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshots whose hourly price is far from the garage usual price (robust z-score)."""
    return analytics.price_outlier_snapshots(Build(spark, source_dir).stage_garages())


def stale_garages(spark: SparkSession, source_dir: str, days: float = 7.0) -> DataFrame:
    """Garages not seen in the last days of scraping, with when they were last seen."""
    return analytics.stale_garages(Build(spark, source_dir).stage_garages(), days)


def charging_connector_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per connector type: stations, connectors, share free and mean power."""
    return analytics.charging_connector_availability(Build(spark, source_dir).stage_places())


def weekly_city_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th-percentile hourly price per city and ISO week."""
    return analytics.weekly_city_price_index(Build(spark, source_dir).stage_garages())


def garage_availability_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per garage and day: snapshots, least, greatest and mean free spaces, full snapshots."""
    return analytics.garage_availability_daily(Build(spark, source_dir).stage_garages())


def charging_brand_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per charging brand: current stations, average rating and total reviews."""
    return analytics.charging_brand_summary(Build(spark, source_dir).stage_places())


def nearest_charging_station_per_garage(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each current garage position, the nearest charging station."""
    return analytics.nearest_charging_station_per_garage(Build(spark, source_dir).dim_location())


def garage_catchment_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per garage: parking places that have it as nearest garage and their demand."""
    b = Build(spark, source_dir)
    return analytics.garage_catchment_demand(model_set.mart_nearest_garage(b.dim_location(), b.place_facts()))


def match_places_to_garages(spark: SparkSession, source_dir: str, max_m: float = 100.0) -> DataFrame:
    """Places named after the operator linked to their nearest garage within max_m."""
    b = Build(spark, source_dir)
    return analytics.match_places_to_garages(b.stage_places(), b.dim_location(), max_m)


def places_in_tariff_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current place with the tariff rows of every zone containing it."""
    b = Build(spark, source_dir)
    return analytics.places_in_tariff_zones(b.stage_places(), b.stage_tariffs())


def garage_place_pairs_within_radius(spark: SparkSession, source_dir: str, radius_m: float = 500.0) -> DataFrame:
    """All (garage, place) pairs of current locations within radius_m."""
    return analytics.garage_place_pairs_within_radius(Build(spark, source_dir).dim_location(), radius_m)


def quarantine_invalid_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the quarantined zones apart and the usable zones for loading onward."""
    raw = RawTables(spark, source_dir).tariffs
    quarantined = _publish(spark, zones.quarantine_invalid_zones(raw), "staging", "quarantined_zones")
    _publish(spark, zones.usable_zones(raw), "staging", "usable_tariff_zones")
    return quarantined


def overlapping_tariff_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of tariff zones whose areas overlap, with containment flags."""
    return zones.overlapping_tariff_zones(RawTables(spark, source_dir).tariffs)


def garage_proximity_clusters(spark: SparkSession, source_dir: str, link_m: float = clusters.LINK_M) -> DataFrame:
    """Clusters of garages chained by links of at most link_m metres."""
    return clusters.garage_proximity_clusters(Build(spark, source_dir).dim_location(), link_m)


def utilization_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on windows before the cut-off, store the model tables and the error
    report, and return the predictions for later windows."""
    predictions, model, report = forecast.utilization_forecast(Build(spark, source_dir).stage_garages())
    _publish(spark, model, "models", "utilization_model")
    _publish(spark, report, "models", "utilization_report")
    return predictions


# ---- approximate ------------------------------------------------------------------


def approx_distinct_garages_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and an estimate of distinct garages per country and scrape day."""
    return approx.approx_distinct_garages_by_day(RawTables(spark, source_dir).garages)


def garage_reach_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """About how many distinct garages each hour, day and week had, by country and together, from stored hourly sketches."""
    prepare_session(spark)
    raw = RawTables(spark, source_dir)
    load = files_digest(spark, [raw.path("garages")])
    summaries = reach.add_load(LayerStore(spark), _merge_target("garage_reach", f"{source_dir} {load}"), raw.garages, load)
    return reach.reach_rollup(summaries)


def approx_hourly_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile hourly price per city."""
    return approx.approx_hourly_price_quantiles(Build(spark, source_dir).stage_garages())


def approx_demand_terciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand tier of each parking place from approximate score cut points."""
    b = Build(spark, source_dir)
    return approx.approx_demand_terciles(model_set.parking_places_with_demand(b.dim_location(), b.place_facts()))


def heavy_hitter_garages(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Garage ids holding at least min_share of all snapshot rows."""
    return approx.heavy_hitter_garages(RawTables(spark, source_dir).garages, min_share)


# ---- merges and history -----------------------------------------------------------


def _batches(df: DataFrame, batches: int) -> list[DataFrame]:
    """Split rows into ``batches`` parts by a hash of the whole row."""
    if batches <= 1:
        return [df]
    part = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(batches))
    return [df.where(part == i) for i in range(batches)]


def _merge_target(name: str, source: str) -> str:
    """Name of the table that the batches of one source are merged into."""
    return f"{name}_{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def merge_snapshots_into_fact(spark: SparkSession, source_dir: str, batches: int = 2) -> DataFrame:
    """Merge all snapshots into the garage fact, batch by batch."""
    store = LayerStore(spark)
    rows = history.fact_batch(Build(spark, source_dir).stage_garages_v1())
    result = None
    for part in _batches(rows, batches):
        result = history.merge_into_fact(LayerStore(spark, store.root), part, name=_merge_target("merged_fact_garages", source_dir))
    return result


def upsert_place_dimension(spark: SparkSession, source_dir: str, batches: int = 2) -> DataFrame:
    """Merge all place fetches into the current-state place dimension, batch by batch."""
    store = LayerStore(spark)
    result = None
    for part in _batches(RawTables(spark, source_dir).places, batches):
        result = history.upsert_place_dimension(LayerStore(spark, store.root), part, name=_merge_target("place_dimension", source_dir))
    return result


def garage_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all staged snapshots into the versioned garage history."""
    return history.merge_history(LayerStore(spark), Build(spark, source_dir).stage_garages(), name=_merge_target("garage_history", source_dir))


def replace_recaptured_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct past scrapes: captured sessions replace the stored snapshots of the same garage and day.

    The raw garages are stored by day, and days without a captured garage stay as they are. Returns the
    whole table; ``audit.recaptured_days`` tells the rows removed, added and left out.
    """
    prepare_session(spark)
    raw, store = RawTables(spark, source_dir), LayerStore(spark)
    loaded = f"{source_dir} {files_digest(spark, [raw.path('garages')])}"
    table = PartedTable(store, "raw", _merge_target("garages_by_day", loaded), day_part("scrape_datetime"))
    if not table.exists():
        table.replace(raw.garages, [])
    captured = store.publish(capture.as_raw_garages(capture.extract_garage_captures(raw.har_entries)), "staging", "recaptured_garages")
    changes = recapture.replace_garage_days(table, captured)
    store.publish(changes, "audit", "recaptured_days")
    return table.rows()


# ---- streams ----------------------------------------------------------------------


def stream_capture_extraction(spark: SparkSession, source_dir: str, home: str | None = None) -> DataFrame:
    """Capture extraction as a resumable stream over arriving entry files. The rows also
    make up one part of the raw garage table, replaced whole after each run."""
    raw, store = RawTables(spark, source_dir), LayerStore(spark)
    home = home or streams.stream_home(spark, "capture_extraction", raw.path("har_entries"))
    streams.start_capture_extraction(spark, raw.path("har_entries"), home)
    extracted = streams.read_capture_extraction(spark, home)
    store.create_typed("raw", "raw_garages", schemas.RAW_GARAGES_DDL, RAW_DESCRIPTIONS["raw_garages"])
    store.load_part(capture.as_raw_garages(extracted), "raw", "raw_garages", _merge_target("captures", home))
    return extracted


def stream_latest_garage_state(spark: SparkSession, source_dir: str, home: str | None = None) -> DataFrame:
    """Current state of every garage, maintained from a stream of snapshots and published as a table."""
    raw = RawTables(spark, source_dir)
    home = home or streams.stream_home(spark, "latest_garage_state", raw.path("garages"))
    streams.start_latest_garage_state(spark, raw.path("garages"), home)
    return _publish(spark, streams.read_latest_garage_state(spark, home), "dwh", _merge_target("garage_state", home))


def stream_hourly_utilization_windows(spark: SparkSession, source_dir: str, home: str | None = None) -> DataFrame:
    """Per garage and scrape hour: counts and mean utilization, from a stream."""
    raw = RawTables(spark, source_dir)
    home = home or streams.stream_home(spark, "hourly_utilization", raw.path("garages"))
    streams.start_hourly_utilization(spark, raw.path("garages"), home)
    return streams.read_hourly_utilization(spark, home)


def stream_place_fetch_dedup(spark: SparkSession, source_dir: str, home: str | None = None) -> DataFrame:
    """Place fetches appended to the raw place table from a stream, with exact repeats dropped."""
    raw, store = RawTables(spark, source_dir), LayerStore(spark)
    home = home or streams.stream_home(spark, "place_fetch_dedup", raw.path("places"))
    store.create_typed("raw", "raw_places", schemas.RAW_PLACES_DDL, RAW_DESCRIPTIONS["raw_places"])
    part = _merge_target("fetches", home)
    deliver = lambda rows, batch_id: store.load_part(rows, "raw", "raw_places", f"{part}-{batch_id}")
    streams.start_place_fetch_dedup(spark, raw.path("places"), home, deliver=deliver)
    return streams.read_place_fetch_dedup(spark, home)


# ---- layer refreshes --------------------------------------------------------------

REFRESH_SCHEMA = "layer string, table_name string, rows bigint"


def _resumable(spark: SparkSession, job: str, inputs: list[str], run_id: str | None) -> tuple[LayerStore, RunRecord]:
    """The table store of this job's unfinished run over the same input, else of a new run."""
    record = RunRecord(spark, LayerStore(spark).root, job, inputs)
    store = LayerStore(spark, run_id=run_id or record.unfinished())
    record.note(store.run_id, finished=False)
    log.info("%s: run %s", job, store.run_id)
    return store, record


class _Building(dict):
    """Tables by name; asking for one waits until it is stored."""

    def __getitem__(self, name: str) -> DataFrame:
        return super().__getitem__(name).result()


def _run_steps(spark: SparkSession, store: LayerStore, steps) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Publish the tables of ``steps`` (layer, name, how to make it), several at a time.

    A step may use the tables of earlier ones. If one fails, those that don't need it are still finished.
    """
    building = _Building()
    with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
        for layer, name, make in steps:
            building[name] = pool.submit(store.publish_lazy, lambda make=make: make(building), layer, name)
    built = {name: building[name] for _, name, _ in steps}
    counts = [(layer, name, built[name].count()) for layer, name, _ in steps]
    return spark.createDataFrame(counts, REFRESH_SCHEMA), built


def refresh_model_layers(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Rebuild the nine model tables layer by layer, each from the stored tables it
    reads, then run the model tests on them.

    A run that was stopped is taken up again, unless its input has changed: tables it
    finished are reused.
    """
    prepare_session(spark)
    raw = RawTables(spark, source_dir)
    store, record = _resumable(spark, "model_layers", [raw.path(key) for key in ("garages", "places", "tariffs")], run_id)
    counts, _ = _build_model_layers(spark, store, raw.garages, raw)
    record.note(store.run_id, finished=True)
    return counts


def refresh_from_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the captured garages to the raw garage table, rebuild and test all model tables
    from it and return the price comparison. Captures loaded again add nothing."""
    prepare_session(spark)
    raw = RawTables(spark, source_dir)
    store, record = _resumable(spark, "from_captures", [raw.path(key) for key in ("garages", "places", "tariffs", "har_entries")], None)
    load_raw_garages(spark, source_dir)
    captured = capture.as_raw_garages(capture.extract_garage_captures(raw.har_entries))
    store.load_part(captured, "raw", "raw_garages", _merge_target("captures", source_dir))
    _, built = _build_model_layers(spark, store, store.table("raw", "raw_garages"), raw)
    record.note(store.run_id, finished=True)
    return built["mart_price_comparison"]


def _build_model_layers(
    spark: SparkSession, store: LayerStore, garages: DataFrame, raw: RawTables
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Publish and test the nine model tables; returns their row counts and the tables."""
    steps = [
        ("staging", "stage_garages", lambda t: model_set.stage_garages(garages)),
        ("staging", "stage_places", lambda t: model_set.stage_places(raw.places)),
        ("staging", "stage_tariffs", lambda t: model_set.stage_tariffs(raw.tariffs)),
        ("dwh", "build_dim_location", lambda t: model_set.dim_location(t["stage_garages"], t["stage_places"])),
        ("dwh", "build_fact_location", lambda t: model_set.fact_location(t["stage_garages"], t["stage_places"])),
        ("dwh", "build_fact_tariffs", lambda t: model_set.fact_tariffs(t["stage_tariffs"])),
        (
            "datamart",
            "mart_price_comparison",
            lambda t: model_set.mart_price_comparison(t["build_dim_location"], t["build_fact_location"], t["build_fact_tariffs"]),
        ),
        ("datamart", "mart_nearest_garage", lambda t: model_set.mart_nearest_garage(t["build_dim_location"], t["build_fact_location"])),
        (
            "datamart",
            "mart_points_of_interest",
            lambda t: model_set.mart_points_of_interest(t["build_dim_location"], t["build_fact_location"]),
        ),
    ]
    counts, built = _run_steps(spark, store, steps)
    tables = dict(built)
    tables["mart_price_trend"] = model_set.mart_price_trend(built["build_dim_location"], built["build_fact_location"])
    store.publish_lazy(lambda: quality_suites.run_model_tests(spark, tables), "audit", "model_test_results")
    return counts, built


def refresh_script_layers(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Rebuild the script-set tables layer by layer; a stopped run is taken up again."""
    prepare_session(spark)
    raw = RawTables(spark, source_dir)
    store, record = _resumable(spark, "script_layers", [raw.path(key) for key in ("garages", "places", "tariffs")], run_id)
    steps = [
        ("staging", "stage_garages_v1", lambda t: script_set.stage_garages_v1(raw.garages)),
        ("staging", "stage_parking_candidates", lambda t: script_set.stage_parking_candidates(raw.places)),
        ("staging", "stage_tariffs", lambda t: model_set.stage_tariffs(raw.tariffs)),
        ("staging", "garage_zone_prices", lambda t: script_set.garage_zone_prices(t["stage_garages_v1"], t["stage_tariffs"])),
        ("dwh", "build_dim_garages", lambda t: script_set.dim_garages(t["stage_garages_v1"])),
        ("dwh", "build_dim_places", lambda t: script_set.dim_places(t["stage_parking_candidates"])),
        ("dwh", "build_fact_garages", lambda t: script_set.fact_garages(t["stage_garages_v1"])),
        ("dwh", "build_fact_parking_candidates", lambda t: script_set.fact_parking_candidates(t["stage_parking_candidates"])),
        ("dwh", "build_fact_tariffs", lambda t: model_set.fact_tariffs(t["stage_tariffs"])),
        (
            "datamart",
            "mart_price_comparison_v1",
            lambda t: script_set.mart_price_comparison_v1(t["build_dim_garages"], t["build_fact_garages"], t["build_fact_tariffs"]),
        ),
        (
            "datamart",
            "mart_nearest_garage_v1",
            lambda t: script_set.mart_nearest_garage_v1(t["build_dim_garages"], t["build_dim_places"], t["build_fact_parking_candidates"]),
        ),
    ]
    counts, _ = _run_steps(spark, store, steps)
    record.note(store.run_id, finished=True)
    return counts


def refresh_charging_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop and recreate the four charging-star tables, in order, in one database."""
    prepare_session(spark)
    raw = RawTables(spark, source_dir)
    store = LayerStore(spark)
    stg = store.recreate(charging.stage_charging(raw.places), CHARGING_DB, "stage_charging")
    fact = store.recreate(charging.fact_charging(stg), CHARGING_DB, "build_fact_charging")
    dim = store.recreate(charging.dim_charging(stg), CHARGING_DB, "build_dim_charging")
    mart = store.recreate(charging.mart_charging_summary(dim, fact), CHARGING_DB, "mart_charging_summary")
    counts = [
        ("staging", "stage_charging", stg.count()),
        ("dwh", "build_fact_charging", fact.count()),
        ("dwh", "build_dim_charging", dim.count()),
        ("datamart", "mart_charging_summary", mart.count()),
    ]
    return spark.createDataFrame(counts, REFRESH_SCHEMA)
