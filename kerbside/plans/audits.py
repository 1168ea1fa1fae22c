"""Audits, profiles and reconciliation across the raw, warehouse and mart layers.

These answer "did the load work?": row counts per day, duplicate keys, orphaned
facts, coverage per country and hour, and a layer-by-layer reconciliation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import labels, times
from kerbside.plans.model_set import (
    BUILD_DIM_LOCATION_SQL,
    BUILD_FACT_LOCATION_SQL,
    GARAGE_PLATFORM,
    MART_PRICE_TREND_SQL,
    STAGE_GARAGES_SQL,
    STAGE_PLACES_SQL,
)
from kerbside.plans.script_set import BUILD_DIM_GARAGES_SQL, BUILD_FACT_GARAGES_SQL


def parking_window_audit(raw_garages: DataFrame, stg_v1: DataFrame, garage_id: str) -> DataFrame:
    """Raw and staged parking windows of one garage id side by side (all pairs)."""
    raw = raw_garages.where(F.col("id") == F.lit(garage_id)).select("id", "parking_from", "parking_to")
    stg = stg_v1.where(F.col("location_id") == F.lit(garage_id)).select(
        "location_id", "parking_from_cet", "parking_to_cet"
    )
    pairs = raw.join(stg, raw["id"] == stg["location_id"], "inner")
    return pairs.select("id", "parking_from", "parking_to", "parking_from_cet", "parking_to_cet")


def duplicate_place_fetches(raw_places: DataFrame) -> DataFrame:
    """Every fetch of a place that occurs on more than one row."""
    repeated = raw_places.groupBy("place_id").count().where(F.col("count") > 1).select("place_id")
    return raw_places.join(repeated, "place_id", "left_semi").select("place_id", "fetched_at")


def daily_counts(df: DataFrame, table_name: str, ts: str) -> DataFrame:
    return df.groupBy(times.utc_date(F.col(ts)).alias("scrape_date")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table_name).alias("table_name"), "scrape_date", "n"
    )


def table_daily_counts(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Daily row counts of several tables, stacked: (name, table, time column)."""
    return reduce(DataFrame.unionByName, [daily_counts(df, name, ts) for name, df, ts in tables])


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-null keys on two or more rows, with their row counts."""
    dup = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return dup.select(F.lit(table_name).alias("table_name"), F.col(key).alias("location_id"), "n")


def orphan_fact_locations(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose non-null location has no dimension row."""
    orphans = fact.where(F.col("location_id").isNotNull()).join(dim.select("location_id"), "location_id", "left_anti")
    return orphans.select("location_id", "scrape_datetime_cet")


def first_seen_cohorts(dim_garages: DataFrame) -> DataFrame:
    """Newly discovered garages per country and first-seen day."""
    return dim_garages.groupBy("country", "first_seen_date").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("location_id").alias("distinct_locations")
    )


def garage_volume_profile(raw_garages: DataFrame) -> DataFrame:
    """Raw rows per country (as stored), scrape day and parking hour."""
    return raw_garages.groupBy(
        F.col("address.country").alias("country"),
        times.utc_date(F.col("scrape_datetime")).alias("scrape_date"),
        times.utc_hour(F.col("parking_from")).alias("parking_from_hour"),
    ).agg(F.count(F.lit(1)).alias("n"))


def price_comparison_coverage(mart: DataFrame) -> DataFrame:
    return mart.groupBy("country", "scrape_date").agg(
        F.countDistinct("location_id").alias("location_ids"), F.count(F.lit(1)).alias("locations")
    )


def price_trend_coverage(trend: DataFrame) -> DataFrame:
    return trend.groupBy("country", "parking_date", "parking_from_hour").agg(
        F.countDistinct("location_id").alias("locations")
    )


KEYS = ["country", "scrape_date", "parking_from_hour"]


def _profile(df: DataFrame, country, day, hour, location, prefix: str) -> DataFrame:
    return df.groupBy(country.alias("country"), day.alias("scrape_date"), hour.alias("parking_from_hour")).agg(
        F.count(F.lit(1)).alias(f"{prefix}_count"), F.countDistinct(location).alias(f"{prefix}_locations")
    )


def reconcile_layers(raw_garages: DataFrame, fact_garages: DataFrame, dim_garages: DataFrame, trend: DataFrame) -> DataFrame:
    """Rows and distinct garages per country, day and parking hour in three layers,
    full-outer-joined on equal keys. NULL keys never match, so such groups show up
    unmatched; the raw layer is dated by scrape day, the others by parking day."""
    raw = _profile(
        raw_garages,
        F.col("address.country"),
        times.utc_date(F.col("scrape_datetime")),
        times.utc_hour(F.col("parking_from")),
        F.col("id"),
        "raw",
    )
    dwh_rows = fact_garages.join(dim_garages.select("location_id", "country"), "location_id")
    dwh = _profile(
        dwh_rows,
        F.col("country"),
        times.utc_date(F.col("parking_from_cet")),
        times.utc_hour(F.col("parking_from_cet")),
        F.col("location_id"),
        "dwh",
    )
    mart = _profile(trend, F.col("country"), F.col("parking_date"), F.col("parking_from_hour"), F.col("location_id"), "datamart")

    r = raw.select(*[F.col(k).alias(f"r_{k}") for k in KEYS], "raw_count", "raw_locations")
    d = dwh.select(*[F.col(k).alias(f"d_{k}") for k in KEYS], "dwh_count", "dwh_locations")
    m = mart.select(*[F.col(k).alias(f"m_{k}") for k in KEYS], "datamart_count", "datamart_locations")
    rd = r.join(d, [r[f"r_{k}"] == d[f"d_{k}"] for k in KEYS], "full")
    rd = rd.select("*", *[F.coalesce(F.col(f"r_{k}"), F.col(f"d_{k}")).alias(f"rd_{k}") for k in KEYS])
    rdm = rd.join(m, [rd[f"rd_{k}"] == m[f"m_{k}"] for k in KEYS], "full")
    return rdm.select(
        *[F.coalesce(F.col(f"rd_{k}"), F.col(f"m_{k}")).alias(k) for k in KEYS],
        "raw_count",
        "dwh_count",
        "datamart_count",
        "raw_locations",
        "dwh_locations",
        "datamart_locations",
    )


SNAPSHOT = ["location_id", "parking_from_cet", "hourly_price"]
LAYERS = ["raw", "dwh", "mart"]

#: Groups of garage days whose digests are compared before any row is.
DIGEST_BUCKETS = 65_536


def row_differences(raw_garages: DataFrame, fact: DataFrame, trend: DataFrame, buckets: int = DIGEST_BUCKETS) -> DataFrame:
    """Snapshots that do not occur equally often in the raw, warehouse and mart tables.

    Each layer is first summed up as one row per bucket of garage days: the number of rows and
    the sum of their 64-bit hashes, whatever their order. Only rows of buckets that differ are
    shuffled and counted one by one, so a sound load costs three narrow scans. Different rows
    with an equal number and sum would stay unseen, by chance once in 2^64 buckets.
    """
    pricing = F.col("pricingAndAvailability")["pricing"]
    raw = raw_garages.select(
        labels.namespaced_key(GARAGE_PLATFORM, F.col("id")).alias("location_id"),
        F.col("parking_from").alias("parking_from_cet"),
        F.try_divide(pricing["cost"], F.col("parking_duration_hours")).alias("hourly_price"),
    )
    layers = [raw, fact.where(F.col("location_id").startswith(f"{GARAGE_PLATFORM}|")), trend]
    day = times.utc_date(F.col("parking_from_cet"))
    rows = reduce(
        DataFrame.unionByName,
        [
            df.select(*SNAPSHOT, F.lit(name).alias("layer"), F.pmod(F.xxhash64("location_id", day), F.lit(buckets)).alias("bucket"))
            for name, df in zip(LAYERS, layers)
        ],
    )
    digests = rows.groupBy("bucket", "layer").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*SNAPSHOT).cast("decimal(20,0)")).alias("hashes")
    )
    same = (F.count(F.lit(1)) == len(LAYERS)) & (F.min("n") == F.max("n")) & (F.min("hashes") == F.max("hashes"))
    differing = digests.groupBy("bucket").agg(same.alias("same")).where(~F.col("same")).select("bucket")
    counts = [F.count_if(F.col("layer") == name).alias(f"{name}_rows") for name in LAYERS]
    # At most one short row a bucket, so the semi join can be broadcast at any size of the tables.
    compared = rows.join(F.broadcast(differing), "bucket", "left_semi").groupBy(*SNAPSHOT).agg(*counts)
    return compared.where("raw_rows <> dwh_rows or dwh_rows <> mart_rows")


# Reference SQL (DuckDB) over the raw inputs registered as views under their file
# names; staged tables are rebuilt inline from the model and script sets' SQL.

DUPLICATE_PLACE_FETCHES_SQL = """
SELECT place_id, timezone('UTC', fetched_at) AS fetched_at FROM place_fetches
WHERE place_id IN (SELECT place_id FROM place_fetches GROUP BY place_id HAVING count(*) > 1)
"""

TABLE_DAILY_COUNTS_SQL = f"""
SELECT 'stage_garages' AS table_name, scrape_datetime_cet::DATE AS scrape_date, count(*)::BIGINT AS n
FROM ({STAGE_GARAGES_SQL}) GROUP BY 2
UNION ALL
SELECT 'build_fact_garages', scrape_datetime_cet::DATE, count(*)::BIGINT FROM ({BUILD_FACT_GARAGES_SQL}) GROUP BY 2
UNION ALL
SELECT 'stage_places', fetched_at::DATE, count(*)::BIGINT FROM ({STAGE_PLACES_SQL}) GROUP BY 2
UNION ALL
SELECT 'build_fact_location', scrape_datetime_cet::DATE, count(*)::BIGINT FROM ({BUILD_FACT_LOCATION_SQL}) GROUP BY 2
"""

DUPLICATE_DIM_KEYS_SQL = f"""
SELECT 'build_dim_garages' AS table_name, location_id, count(*)::BIGINT AS n
FROM ({BUILD_DIM_GARAGES_SQL}) WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
UNION ALL
SELECT 'build_dim_location', location_id, count(*)::BIGINT
FROM ({BUILD_DIM_LOCATION_SQL}) WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
"""

ORPHAN_FACT_LOCATIONS_SQL = f"""
SELECT location_id, scrape_datetime_cet FROM ({BUILD_FACT_LOCATION_SQL}) f
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM ({BUILD_DIM_LOCATION_SQL}) WHERE location_id IS NOT NULL)
"""

FIRST_SEEN_COHORTS_SQL = f"""
SELECT country, first_seen_date, count(*)::BIGINT AS n, count(DISTINCT location_id)::BIGINT AS distinct_locations
FROM ({BUILD_DIM_GARAGES_SQL}) GROUP BY country, first_seen_date
"""

GARAGE_VOLUME_PROFILE_SQL = """
SELECT address.country AS country, timezone('UTC', scrape_datetime)::DATE AS scrape_date,
       hour(timezone('UTC', parking_from))::BIGINT AS parking_from_hour, count(*)::BIGINT AS n
FROM garage_snapshots GROUP BY ALL
"""

PRICE_TREND_COVERAGE_SQL = f"""
SELECT country, parking_date, parking_from_hour, count(DISTINCT location_id)::BIGINT AS locations
FROM ({MART_PRICE_TREND_SQL}) GROUP BY ALL
"""

RECONCILE_LAYERS_SQL = f"""
WITH raw AS (
  SELECT address.country AS country, timezone('UTC', scrape_datetime)::DATE AS scrape_date,
         hour(timezone('UTC', parking_from))::BIGINT AS parking_from_hour,
         count(*)::BIGINT AS raw_count, count(DISTINCT id)::BIGINT AS raw_locations
  FROM garage_snapshots GROUP BY ALL
), dwh AS (
  SELECT d.country, f.parking_from_cet::DATE AS scrape_date, hour(f.parking_from_cet)::BIGINT AS parking_from_hour,
         count(*)::BIGINT AS dwh_count, count(DISTINCT f.location_id)::BIGINT AS dwh_locations
  FROM ({BUILD_FACT_GARAGES_SQL}) f JOIN ({BUILD_DIM_GARAGES_SQL}) d ON f.location_id = d.location_id GROUP BY ALL
), mart AS (
  SELECT country, parking_date AS scrape_date, parking_from_hour,
         count(*)::BIGINT AS datamart_count, count(DISTINCT location_id)::BIGINT AS datamart_locations
  FROM ({MART_PRICE_TREND_SQL}) GROUP BY ALL
), rd AS (
  SELECT coalesce(r.country, d.country) AS country, coalesce(r.scrape_date, d.scrape_date) AS scrape_date,
         coalesce(r.parking_from_hour, d.parking_from_hour) AS parking_from_hour,
         raw_count, dwh_count, raw_locations, dwh_locations
  FROM raw r FULL JOIN dwh d
    ON r.country = d.country AND r.scrape_date = d.scrape_date AND r.parking_from_hour = d.parking_from_hour
)
SELECT coalesce(rd.country, m.country) AS country, coalesce(rd.scrape_date, m.scrape_date) AS scrape_date,
       coalesce(rd.parking_from_hour, m.parking_from_hour) AS parking_from_hour,
       raw_count, dwh_count, datamart_count, raw_locations, dwh_locations, datamart_locations
FROM rd FULL JOIN mart m
  ON rd.country = m.country AND rd.scrape_date = m.scrape_date AND rd.parking_from_hour = m.parking_from_hour
"""

LAYER_ROW_DIFFERENCES_SQL = f"""
WITH layers AS (
  SELECT 'raw' AS layer, 'parkbee|' || id AS location_id, timezone('UTC', parking_from) AS parking_from_cet,
         pricingAndAvailability.pricing.cost / nullif(parking_duration_hours, 0) AS hourly_price
  FROM garage_snapshots
  UNION ALL
  SELECT 'dwh', location_id, parking_from_cet, hourly_price FROM ({BUILD_FACT_LOCATION_SQL}) WHERE starts_with(location_id, 'parkbee|')
  UNION ALL
  SELECT 'mart', location_id, parking_from_cet, hourly_price FROM ({MART_PRICE_TREND_SQL})
), counts AS (
  SELECT location_id, parking_from_cet, hourly_price, count(*) FILTER (layer = 'raw') AS raw_rows,
         count(*) FILTER (layer = 'dwh') AS dwh_rows, count(*) FILTER (layer = 'mart') AS mart_rows
  FROM layers GROUP BY ALL
)
SELECT * FROM counts WHERE raw_rows <> dwh_rows OR dwh_rows <> mart_rows
"""
