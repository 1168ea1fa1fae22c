"""The model set: staging, warehouse and mart tables of the main build.

Layers and what reads what::

    raw garages -> stage_garages --+-> dim_location --+-> mart_nearest_garage
    raw places  -> stage_places  --+-> fact_location -+-> mart_points_of_interest
    raw tariffs -> stage_tariffs ----> fact_tariffs  -+-> mart_price_comparison

Every function takes DataFrames and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import geo, labels, times
from kerbside.operators.latest import latest_row, latest_rows
from kerbside.operators.ranking import exact_ntile
from kerbside.operators.spatial import left_zone_join, nearest, radius_pairs

GARAGE_PLATFORM = "parkbee"
PLACE_PLATFORM = "google"

# Defaults of the points-of-interest mart: the scrape day and the radius counted.
POI_DAY = date(2025, 12, 18)
POI_RADIUS_M = 500.0
POI_TYPES = ["office", "parking"]

# Price comparison outlier bounds: utilization in [0, 1] and at most this hourly price.
MAX_HOURLY_PRICE = 20.0


def stage_garages(raw_garages: DataFrame) -> DataFrame:
    """One row per snapshot with an id (empty ids stay, no deduplication)."""
    g = raw_garages.where(F.col("id").isNotNull())
    pa = F.col("pricingAndAvailability")
    total = pa["availability"]["totalSpaces"]
    available = pa["availability"]["availableSpaces"]
    return g.select(
        F.lit(GARAGE_PLATFORM).alias("platform"),
        labels.namespaced_key(GARAGE_PLATFORM, F.col("id")).alias("location_id"),
        "name",
        "latitude",
        "longitude",
        F.col("address.city").alias("city"),
        F.col("address.country").alias("country"),
        pa["pricing"]["cost"].alias("price_cost"),
        pa["pricing"]["currency"].alias("price_currency"),
        available.alias("available_spaces"),
        total.alias("total_spaces"),
        labels.utilization_rate(total, available).alias("utilization_rate"),
        F.col("scrape_datetime").alias("scrape_datetime_cet"),
        F.col("parking_from").alias("parking_from_cet"),
        F.col("parking_to").alias("parking_to_cet"),
        times.utc_hour(F.col("parking_from")).alias("parking_from_hour"),
        times.utc_hour(F.col("parking_to")).alias("parking_to_hour"),
        times.weekday_abbrev(F.col("parking_from")).alias("parking_from_weekday"),
        "parking_duration_hours",
        F.try_divide(pa["pricing"]["cost"], F.col("parking_duration_hours")).alias("hourly_price"),
    )


def stage_places(raw_places: DataFrame) -> DataFrame:
    """Latest fetch of each place (greatest fetched_at, then most reviews), with a
    namespaced key, point, primary type and six-way location type."""
    latest = latest_row(raw_places, "place_id", [F.col("fetched_at"), F.col("user_ratings_total")])
    primary = labels.primary_type(F.col("types"))
    return latest.select(
        F.lit(PLACE_PLATFORM).alias("platform"),
        labels.namespaced_key(PLACE_PLATFORM, F.col("place_id")).alias("location_id"),
        "name",
        "address",
        "lat",
        "lng",
        geo.geo_point(F.col("lng"), F.col("lat")).alias("geom"),
        primary.alias("primary_type"),
        "types",
        labels.classify_location(F.col("name"), primary, F.col("types")).alias("location_type"),
        "rating",
        "user_ratings_total",
        "google_maps_url",
        "search_keyword",
        "search_radius_m",
        "connector_type",
        "power_kw",
        "available_count",
        "total_count",
        "charging_info_raw",
        "parking_address",
        "parking_summary",
        "parking_types_raw",
        "fetched_at",
    )


def zone_geometries(raw_tariffs: DataFrame) -> DataFrame:
    """Per zone: parsed polygons and their centroid, computed once before any unnest."""
    z = raw_tariffs.select(
        "zone_id",
        F.get(F.col("description.__invalid_keys__"), 0)["value"].alias("description"),
        geo.parse_geojson_polygons(F.col("location_json")).alias("geom"),
        "tarieven",
        "location_json",
    )
    return z.withColumn("_centroid", geo.polygon_centroid(F.col("geom")))


def tariff_rows(zones: DataFrame, parse: Callable[[Column], Column] = labels.parse_rate, keep_missing: bool = False) -> DataFrame:
    """One row per zone, tariff and rate text; NULL rate texts are dropped unless ``keep_missing``."""
    t = zones.select("*", F.explode("tarieven").alias("_tariff"))
    r = t.select("*", F.explode(F.col("_tariff.__invalid_keys__")).alias("_rate"))
    r = r if keep_missing else r.where(F.col("_rate.key").isNotNull())
    first_period = F.get(F.col("_rate.value.__invalid_keys__"), 0)
    return r.select(
        "zone_id",
        "description",
        "geom",
        parse(F.col("_rate.key")).alias("hourly_rate"),
        first_period["key"].alias("periode"),
        first_period["value"].alias("days"),
        F.col("_centroid.lat").alias("zone_lat"),
        F.col("_centroid.lng").alias("zone_lng"),
        F.col("_rate.key").alias("_rate_text"),
        F.col("_rate.value.__invalid_keys__").alias("_periods"),
    )


def stage_tariffs(raw_tariffs: DataFrame) -> DataFrame:
    """One row per zone, tariff and rate, with parsed rate, first period, polygon
    and centroid."""
    return tariff_rows(zone_geometries(raw_tariffs)).drop("_rate_text", "_periods")


def dim_location(stg_garages: DataFrame, stg_places: DataFrame) -> DataFrame:
    """Latest attributes of every garage (all tied latest rows) and every place."""
    seen = stg_garages.groupBy("location_id").agg(
        F.date_trunc("day", F.min("scrape_datetime_cet")).alias("first_seen_date"),
        F.date_trunc("day", F.max("scrape_datetime_cet")).alias("last_seen_date"),
    )
    latest = latest_rows(stg_garages, "location_id", "scrape_datetime_cet").join(seen, "location_id")
    null_str = F.lit(None).cast("string")
    garages = latest.select(
        "platform",
        "location_id",
        F.col("location_id").alias("external_id"),
        "country",
        "city",
        "name",
        null_str.alias("address"),
        null_str.alias("primary_type"),
        F.lit("parking").alias("location_type"),
        "latitude",
        "longitude",
        null_str.alias("url"),
        geo.geo_point(F.col("longitude"), F.col("latitude")).alias("geom"),
        "first_seen_date",
        "last_seen_date",
    )
    places = stg_places.select(
        "platform",
        "location_id",
        F.col("location_id").alias("external_id"),
        null_str.alias("country"),
        null_str.alias("city"),
        "name",
        "address",
        "primary_type",
        "location_type",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("google_maps_url").alias("url"),
        geo.geo_point(F.col("lng"), F.col("lat")).alias("geom"),
        F.col("fetched_at").alias("first_seen_date"),
        F.col("fetched_at").alias("last_seen_date"),
    )
    return garages.unionByName(places)


def fact_location(stg_garages: DataFrame, stg_places: DataFrame) -> DataFrame:
    """Every garage snapshot plus one row per current place."""
    null = F.lit(None)
    garages = stg_garages.select(
        "location_id",
        "scrape_datetime_cet",
        "parking_from_cet",
        "parking_from_weekday",
        F.col("total_spaces").cast("double").alias("total_spaces"),
        F.col("available_spaces").cast("double").alias("available_spaces"),
        labels.utilization_rate(F.col("total_spaces"), F.col("available_spaces")).alias("utilization_rate"),
        "hourly_price",
        null.cast("double").alias("avg_rating"),
        null.cast("bigint").alias("ratings"),
    )
    places = stg_places.select(
        "location_id",
        F.col("fetched_at").alias("scrape_datetime_cet"),
        null.cast("timestamp").alias("parking_from_cet"),
        null.cast("string").alias("parking_from_weekday"),
        F.col("total_count").alias("total_spaces"),
        F.col("available_count").alias("available_spaces"),
        labels.utilization_rate(F.col("total_count"), F.col("available_count")).alias("utilization_rate"),
        null.cast("double").alias("hourly_price"),
        F.col("rating").alias("avg_rating"),
        F.col("user_ratings_total").alias("ratings"),
    )
    return garages.unionByName(places)


def fact_tariffs(stg_tariffs: DataFrame) -> DataFrame:
    """The staged tariff rows in warehouse column order."""
    return stg_tariffs.select("zone_id", "days", "description", "hourly_rate", "periode", "zone_lat", "zone_lng", "geom")


def _latest_garage_facts(dim: DataFrame, fact: DataFrame, dim_cols: list[str]) -> DataFrame:
    # Places lie in the same fact table; their keys start with another platform.
    snapshots = fact.where(F.col("location_id").startswith(f"{GARAGE_PLATFORM}|"))
    latest = latest_rows(snapshots, "location_id", "scrape_datetime_cet")
    garages = dim.where(F.col("platform") == GARAGE_PLATFORM).select("location_id", *dim_cols)
    return latest.join(garages, "location_id")


def mart_price_comparison(dim: DataFrame, fact: DataFrame, fact_tariffs_df: DataFrame) -> DataFrame:
    """Each garage's latest snapshot against the tariff of every zone containing it.

    Outliers are removed after the latest snapshot is chosen, so a garage whose
    latest snapshot is an outlier drops out. Every tariff row of a containing zone
    gives a row (identical rows included); no zone gives one row with NULL zone
    columns.
    """
    rows = _latest_garage_facts(dim, fact, ["name", "city", "country", "latitude", "longitude", "geom"])
    rows = rows.where(F.col("utilization_rate").between(0.0, 1.0) & (F.col("hourly_price") <= MAX_HOURLY_PRICE))
    rows = rows.withColumn("_px", F.col("geom.lng")).withColumn("_py", F.col("geom.lat"))
    zoned = left_zone_join(rows, ("_px", "_py"), fact_tariffs_df, ["zone_id", "hourly_rate"])
    gap = F.col("hourly_price") - F.col("hourly_rate")
    return zoned.select(
        times.utc_date(F.col("scrape_datetime_cet")).alias("scrape_date"),
        "parking_from_cet",
        "name",
        "location_id",
        "city",
        "country",
        "latitude",
        "longitude",
        "utilization_rate",
        "hourly_price",
        "available_spaces",
        "total_spaces",
        "zone_id",
        F.col("hourly_rate").alias("public_hourly_price"),
        gap.alias("price_gap"),
        labels.price_position(gap).alias("price_position"),
    )


def parking_places_with_demand(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Places whose primary type mentions parking, with their demand score."""
    places = dim.where(
        (F.col("platform") == PLACE_PLATFORM) & F.lower(F.col("primary_type")).contains("parking")
    ).select("location_id", "name", "address", "primary_type", "latitude", "longitude", "url", "geom")
    facts = fact.select("location_id", "avg_rating", "ratings")
    joined = facts.join(places, "location_id")
    score = F.col("ratings") + F.coalesce(F.col("avg_rating") * 10.0, F.lit(0.0))
    return joined.withColumn("demand_score", score.cast("double"))


def demand_terciles(places: DataFrame) -> DataFrame:
    """Three near-equal tiles by demand score (highest first, NULL last), then id."""
    return exact_ntile(places, 3, [F.col("demand_score").desc_nulls_last(), F.col("location_id").asc_nulls_last()], "demand_bucket")


def nearest_garages(queries: DataFrame, garages: DataFrame, query_key: str) -> DataFrame:
    """Nearest garage of each query (``query_key``, ``_qx``, ``_qy``) among garage rows
    (``location_id``, ``geom``, name, city, country, latitude, longitude)."""
    targets = garages.where(F.col("geom").isNotNull()).select(
        F.col("location_id").alias("g_location_id"),
        F.col("geom.lng").alias("_tx"),
        F.col("geom.lat").alias("_ty"),
        F.col("name").alias("g_name"),
        F.col("city").alias("g_city"),
        F.col("country").alias("g_country"),
        F.col("latitude").alias("g_lat"),
        F.col("longitude").alias("g_lng"),
    )
    return nearest(
        queries,
        targets,
        query_key,
        ("_qx", "_qy"),
        "g_location_id",
        ("_tx", "_ty"),
        ["g_name", "g_city", "g_country", "g_lat", "g_lng"],
    )


def mart_nearest_garage(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Parking places with their demand tier and nearest garage with distance band."""
    places = demand_terciles(parking_places_with_demand(dim, fact))
    garages = dim.where(F.col("platform") == GARAGE_PLATFORM)
    if garages.where(F.col("geom").isNotNull()).isEmpty():
        places = places.where(F.lit(False))
    queries = places.select(
        F.col("location_id").alias("q_id"), F.col("geom.lng").alias("_qx"), F.col("geom.lat").alias("_qy")
    ).distinct()
    best = nearest_garages(queries, garages, "q_id")
    rows = places.join(best, places["location_id"] == best["q_id"], "left")
    dist = F.col("distance_m")
    return rows.select(
        "location_id",
        F.col("name").alias("google_place_name"),
        F.col("address").alias("google_place_address"),
        "primary_type",
        F.col("latitude").alias("google_lat"),
        F.col("longitude").alias("google_lng"),
        "url",
        F.col("avg_rating").alias("google_rating"),
        F.col("ratings").alias("google_reviews"),
        "demand_score",
        labels.demand_tier(F.col("name"), F.col("demand_bucket"), (2,)).alias("demand_category"),
        F.col("g_location_id").alias("parkbee_location_id"),
        F.col("g_name").alias("parkbee_name"),
        F.col("g_city").alias("parkbee_city"),
        F.col("g_country").alias("parkbee_country"),
        F.col("g_lat").alias("parkbee_lat"),
        F.col("g_lng").alias("parkbee_lng"),
        dist.alias("distance_meters"),
        (dist / 1000.0).alias("distance_km"),
        labels.distance_band(dist).alias("distance_category"),
        labels.operator_flag(F.col("name")).alias("on_parkbee"),
    )


def _day_range(day: date) -> tuple[datetime, datetime]:
    start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    return start, start + timedelta(days=1)


def mart_points_of_interest(dim: DataFrame, fact: DataFrame, day: date = POI_DAY, radius_m: float = POI_RADIUS_M) -> DataFrame:
    """One scrape day's garage snapshots with nearby office and car-park counts,
    stacked with those places for mapping.

    Snapshots are grouped by window start, name, position and utilization, not by
    garage, so identical snapshots merge and their counts add up.
    """
    start, end = _day_range(day)
    snaps = fact.where((F.col("scrape_datetime_cet") >= F.lit(start)) & (F.col("scrape_datetime_cet") < F.lit(end)))
    garages = dim.where(F.col("platform") == GARAGE_PLATFORM).select("location_id", "name", "latitude", "longitude")
    rows = snaps.select("location_id", "parking_from_cet", "utilization_rate").join(garages, "location_id")
    pois = dim.where((F.col("platform") == PLACE_PLATFORM) & F.col("location_type").isin(*POI_TYPES))

    group_cols = ["parking_from_cet", "name", "latitude", "longitude", "utilization_rate"]
    # Count POIs per distinct garage position once; the per-row sum is a join on the position.
    positions = rows.select(F.col("longitude").alias("_gx"), F.col("latitude").alias("_gy")).distinct()
    poi_pts = pois.where(F.col("geom").isNotNull()).select(
        F.col("location_id").alias("_poi"), F.col("geom.lng").alias("_px"), F.col("geom.lat").alias("_py")
    )
    near = radius_pairs(positions, poi_pts, radius_m, ("_gx", "_gy"), ("_px", "_py"))
    counts = near.groupBy("_gx", "_gy").agg(F.count("_poi").alias("_n"))
    counted = rows.join(
        counts, (rows["longitude"] == counts["_gx"]) & (rows["latitude"] == counts["_gy"]), "left"
    )
    grouped = counted.groupBy(*group_cols).agg(F.sum(F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("poi_count_500m"))
    garage_layer = grouped.select(
        F.lit("parkbee").alias("record_type"),
        "name",
        F.lit("park bee").alias("location_type"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lng"),
        geo.geo_point(F.col("longitude"), F.col("latitude")).alias("geom"),
        F.lit(None).cast("string").alias("url"),
        "utilization_rate",
        "poi_count_500m",
    )
    poi_layer = pois.select(
        F.lit("google_poi").alias("record_type"),
        "name",
        "location_type",
        F.col("geom.lat").alias("lat"),
        F.col("geom.lng").alias("lng"),
        "geom",
        "url",
        F.lit(None).cast("double").alias("utilization_rate"),
        F.lit(None).cast("bigint").alias("poi_count_500m"),
    )
    return garage_layer.unionByName(poi_layer)


def mart_price_trend(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Hourly price of every garage snapshot by parking day and hour."""
    garages = dim.where(F.col("platform") == GARAGE_PLATFORM).select("location_id", "country", "city", "name")
    rows = fact.select("location_id", "parking_from_cet", "hourly_price").join(garages, "location_id")
    return rows.select(
        "country",
        "city",
        "name",
        "location_id",
        "parking_from_cet",
        times.utc_date(F.col("parking_from_cet")).alias("parking_date"),
        times.utc_hour(F.col("parking_from_cet")).alias("parking_from_hour"),
        "hourly_price",
    )


# Reference SQL (DuckDB) over the raw inputs registered as views under their file
# names; times are compared as UTC wall-clock values.

STAGE_GARAGES_SQL = """
SELECT 'parkbee' AS platform,
       'parkbee|' || id AS location_id,
       name, latitude, longitude,
       address.city AS city, address.country AS country,
       pricingAndAvailability.pricing.cost AS price_cost,
       pricingAndAvailability.pricing.currency AS price_currency,
       pricingAndAvailability.availability.availableSpaces AS available_spaces,
       pricingAndAvailability.availability.totalSpaces AS total_spaces,
       CASE WHEN pricingAndAvailability.availability.totalSpaces > 0
            THEN (pricingAndAvailability.availability.totalSpaces - pricingAndAvailability.availability.availableSpaces)::DOUBLE
                 / pricingAndAvailability.availability.totalSpaces END AS utilization_rate,
       timezone('UTC', scrape_datetime) AS scrape_datetime_cet,
       timezone('UTC', parking_from) AS parking_from_cet,
       timezone('UTC', parking_to) AS parking_to_cet,
       hour(timezone('UTC', parking_from))::BIGINT AS parking_from_hour,
       hour(timezone('UTC', parking_to))::BIGINT AS parking_to_hour,
       strftime(timezone('UTC', parking_from), '%a') AS parking_from_weekday,
       parking_duration_hours,
       pricingAndAvailability.pricing.cost / nullif(parking_duration_hours, 0) AS hourly_price
FROM garage_snapshots
WHERE id IS NOT NULL
"""

STAGE_PLACES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY place_id
    ORDER BY fetched_at DESC, user_ratings_total DESC NULLS LAST, name DESC NULLS LAST,
             address DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST, types DESC NULLS LAST,
             rating DESC NULLS LAST, google_maps_url DESC NULLS LAST, search_keyword DESC NULLS LAST,
             search_radius_m DESC NULLS LAST, connector_type DESC NULLS LAST, power_kw DESC NULLS LAST,
             available_count DESC NULLS LAST, total_count DESC NULLS LAST, charging_info_raw DESC NULLS LAST,
             is_parking DESC NULLS LAST, parking_address DESC NULLS LAST, parking_summary DESC NULLS LAST,
             parking_types_raw DESC NULLS LAST) AS rn
  FROM place_fetches
), latest AS (
  SELECT *, string_split(types, ',')[1] AS primary_type FROM ranked WHERE rn = 1
)
SELECT 'google' AS platform, 'google|' || place_id AS location_id, name, address, lat, lng,
       CASE WHEN lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
            THEN {'lng': lng, 'lat': lat} END AS geom,
       primary_type, types,
       CASE WHEN contains(lower(name), 'parkbee') THEN 'parking_parkbee'
            WHEN primary_type = 'parking' THEN 'parking'
            WHEN lower(name) LIKE '%charging%station%' OR contains(lower(name), 'recharge')
                 OR primary_type = 'oplaadpunt' THEN 'charging station'
            WHEN contains(primary_type, 'store') THEN 'store'
            WHEN contains(primary_type, 'office') OR contains(primary_type, 'company')
                 OR primary_type IN ('real_estate_agency', 'plumber', 'accounting', 'finance', 'bank', 'lawyer',
                                     'general_contractor', 'insurance_agency', 'point_of_interest')
                 OR contains(types, 'finance') THEN 'office'
            ELSE 'other' END AS location_type,
       rating, user_ratings_total, google_maps_url, search_keyword, search_radius_m,
       connector_type, power_kw, available_count, total_count, charging_info_raw,
       parking_address, parking_summary, parking_types_raw, timezone('UTC', fetched_at) AS fetched_at
FROM latest
"""

BUILD_DIM_LOCATION_SQL = f"""
WITH g AS ({STAGE_GARAGES_SQL}), p AS ({STAGE_PLACES_SQL}),
seen AS (
  SELECT location_id, date_trunc('day', min(scrape_datetime_cet)) AS first_seen_date,
         date_trunc('day', max(scrape_datetime_cet)) AS last_seen_date
  FROM g GROUP BY location_id
), latest AS (
  SELECT g.* FROM g JOIN (SELECT location_id, max(scrape_datetime_cet) AS m FROM g GROUP BY location_id) x
    ON g.location_id = x.location_id AND g.scrape_datetime_cet = x.m
)
SELECT l.platform, l.location_id, l.location_id AS external_id, l.country, l.city, l.name,
       NULL::VARCHAR AS address, NULL::VARCHAR AS primary_type, 'parking' AS location_type,
       l.latitude, l.longitude, NULL::VARCHAR AS url,
       CASE WHEN l.longitude BETWEEN -180 AND 180 AND l.latitude BETWEEN -90 AND 90
            THEN {{'lng': l.longitude, 'lat': l.latitude}} END AS geom,
       s.first_seen_date::TIMESTAMP AS first_seen_date, s.last_seen_date::TIMESTAMP AS last_seen_date
FROM latest l JOIN seen s ON l.location_id = s.location_id
UNION ALL
SELECT platform, location_id, location_id, NULL, NULL, name, address, primary_type, location_type,
       lat, lng, google_maps_url, geom, fetched_at, fetched_at
FROM p
"""

BUILD_FACT_LOCATION_SQL = f"""
WITH g AS ({STAGE_GARAGES_SQL}), p AS ({STAGE_PLACES_SQL})
SELECT location_id, scrape_datetime_cet, parking_from_cet, parking_from_weekday,
       total_spaces::DOUBLE AS total_spaces, available_spaces::DOUBLE AS available_spaces,
       utilization_rate, hourly_price, NULL::DOUBLE AS avg_rating, NULL::BIGINT AS ratings
FROM g
UNION ALL
SELECT location_id, fetched_at, NULL::TIMESTAMP, NULL::VARCHAR, total_count, available_count,
       CASE WHEN total_count > 0 THEN (total_count - available_count) / total_count END,
       NULL::DOUBLE, rating, user_ratings_total
FROM p
"""

MART_PRICE_TREND_SQL = f"""
WITH d AS ({BUILD_DIM_LOCATION_SQL}), f AS ({BUILD_FACT_LOCATION_SQL})
SELECT d.country, d.city, d.name, f.location_id, f.parking_from_cet,
       f.parking_from_cet::DATE AS parking_date, hour(f.parking_from_cet)::BIGINT AS parking_from_hour,
       f.hourly_price
FROM f JOIN d ON f.location_id = d.location_id
WHERE d.platform = 'parkbee'
"""

MART_NEAREST_GARAGE_SQL = f"""
WITH d AS ({BUILD_DIM_LOCATION_SQL}), f AS ({BUILD_FACT_LOCATION_SQL}),
places AS (
  SELECT f.location_id, d.name, d.address, d.primary_type, d.latitude, d.longitude, d.url, d.geom,
         f.avg_rating, f.ratings, (f.ratings + coalesce(f.avg_rating * 10, 0))::DOUBLE AS demand_score
  FROM f JOIN d ON f.location_id = d.location_id
  WHERE d.platform = 'google' AND contains(lower(d.primary_type), 'parking')
), tiles AS (
  SELECT *, ntile(3) OVER (ORDER BY demand_score DESC NULLS LAST, location_id) AS bucket FROM places
), garages AS (
  SELECT * FROM d WHERE platform = 'parkbee' AND geom IS NOT NULL
), pairs AS (
  SELECT t.location_id, g.location_id AS g_id, g.name AS g_name, g.city AS g_city, g.country AS g_country,
         g.latitude AS g_lat, g.longitude AS g_lng,
         2 * 6371008.8 * asin(sqrt(least(1.0,
            pow(sin(radians(g.geom.lat - t.geom.lat) / 2), 2)
            + cos(radians(t.geom.lat)) * cos(radians(g.geom.lat)) * pow(sin(radians(g.geom.lng - t.geom.lng) / 2), 2)))) AS dist
  FROM tiles t, garages g WHERE t.geom IS NOT NULL
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id
      ORDER BY dist, g_id, g_name NULLS FIRST, g_city NULLS FIRST, g_country NULLS FIRST, g_lat NULLS FIRST, g_lng NULLS FIRST) AS rn
    FROM pairs) WHERE rn = 1
)
SELECT t.location_id, t.name AS google_place_name, t.address AS google_place_address, t.primary_type,
       t.latitude AS google_lat, t.longitude AS google_lng, t.url, t.avg_rating AS google_rating,
       t.ratings AS google_reviews, t.demand_score,
       CASE WHEN t.name IN ('Parkeergarage De Opgang', 'Markenhoven', 'Parking Panorama', 'Parking Place Eugène Flagey')
            THEN 'High - Recommended' WHEN t.bucket = 1 THEN 'High' WHEN t.bucket = 2 THEN 'Medium' ELSE 'Low' END
         AS demand_category,
       b.g_id AS parkbee_location_id, b.g_name AS parkbee_name, b.g_city AS parkbee_city,
       b.g_country AS parkbee_country, b.g_lat AS parkbee_lat, b.g_lng AS parkbee_lng,
       b.dist AS distance_meters, b.dist / 1000 AS distance_km,
       CASE WHEN b.dist <= 100 THEN '0–100m (Very Close)' WHEN b.dist <= 300 THEN '100–300m (Close)'
            WHEN b.dist <= 500 THEN '300–500m (Walkable)' WHEN b.dist <= 1000 THEN '0.5–1 km (Slightly Far)'
            ELSE '> 1 km (Far)' END AS distance_category,
       CASE WHEN contains(lower(t.name), 'parkbee') THEN 'Yes' ELSE 'No' END AS on_parkbee
FROM tiles t LEFT JOIN best b ON t.location_id = b.location_id
WHERE EXISTS (SELECT 1 FROM garages)
"""

MART_POINTS_OF_INTEREST_SQL = f"""
WITH d AS ({BUILD_DIM_LOCATION_SQL}), f AS ({BUILD_FACT_LOCATION_SQL}),
rows AS (
  SELECT f.parking_from_cet, f.utilization_rate, g.name, g.latitude, g.longitude
  FROM f JOIN d g ON f.location_id = g.location_id
  WHERE g.platform = 'parkbee'
    AND f.scrape_datetime_cet >= TIMESTAMP '2025-12-18 00:00:00' AND f.scrape_datetime_cet < TIMESTAMP '2025-12-19 00:00:00'
), pois AS (
  SELECT * FROM d WHERE platform = 'google' AND location_type IN ('office', 'parking')
), counted AS (
  SELECT r.*, (SELECT count(*) FROM pois p WHERE p.geom IS NOT NULL
                 AND 2 * 6371008.8 * asin(sqrt(least(1.0,
                       pow(sin(radians(p.geom.lat - r.latitude) / 2), 2)
                       + cos(radians(r.latitude)) * cos(radians(p.geom.lat))
                         * pow(sin(radians(p.geom.lng - r.longitude) / 2), 2)))) <= 500) AS n
  FROM rows r
)
SELECT 'parkbee' AS record_type, name, 'park bee' AS location_type, latitude AS lat, longitude AS lng,
       CASE WHEN longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
            THEN {{'lng': longitude, 'lat': latitude}} END AS geom,
       NULL::VARCHAR AS url, utilization_rate, sum(n)::BIGINT AS poi_count_500m
FROM counted GROUP BY parking_from_cet, name, latitude, longitude, utilization_rate
UNION ALL
SELECT 'google_poi', name, location_type, geom.lat, geom.lng, geom, url, NULL::DOUBLE, NULL::BIGINT FROM pois
"""
