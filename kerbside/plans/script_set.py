"""The script set: a second staging, warehouse and mart build with its own formulas.

It keys garages by their bare id, keeps the extractor's rounded hourly price in
staging, ranks every parking fetch (not deduplicated) into five demand buckets, and
keeps one row per attribute version of a place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import geo, labels, times
from kerbside.operators.latest import latest_rows
from kerbside.operators.ranking import exact_ntile
from kerbside.operators.spatial import left_zone_join
from kerbside.plans.model_set import MAX_HOURLY_PRICE, nearest_garages


def stage_garages_v1(raw_garages: DataFrame) -> DataFrame:
    """Snapshots with an id, keyed by the bare id, with the stored rounded price."""
    pa = F.col("pricingAndAvailability")
    return raw_garages.where(F.col("id").isNotNull()).select(
        F.col("id").alias("location_id"),
        "name",
        "latitude",
        "longitude",
        F.col("address.city").alias("city"),
        F.col("address.country").alias("country"),
        pa["pricing"]["cost"].alias("price_cost"),
        pa["pricing"]["currency"].alias("price_currency"),
        pa["availability"]["availableSpaces"].alias("available_spaces"),
        pa["availability"]["totalSpaces"].alias("total_spaces"),
        F.col("scrape_datetime").alias("scrape_datetime_cet"),
        F.col("parking_from").alias("parking_from_cet"),
        F.col("parking_to").alias("parking_to_cet"),
        "parking_duration_hours",
        "hourly_price",
    )


def stage_parking_candidates(raw_places: DataFrame) -> DataFrame:
    """Every fetch whose types mention parking, scored by reviews x rating and cut
    into five demand buckets over all fetches."""
    rows = raw_places.where(F.lower(F.col("types")).contains("parking")).select(
        "place_id",
        "name",
        "address",
        "lat",
        "lng",
        geo.geo_point(F.col("lng"), F.col("lat")).alias("geom"),
        "types",
        "rating",
        "user_ratings_total",
        "fetched_at",
        "google_maps_url",
        (F.col("user_ratings_total") * F.col("rating")).alias("demand_score"),
    )
    # Rows equal in score, fetch time and place may come in any order; the other
    # columns break such ties so a rerun gives every row the same bucket.
    order = [
        F.col("demand_score").desc_nulls_last(),
        F.col("fetched_at").asc_nulls_last(),
        F.col("place_id").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ["name", "address", "lat", "lng", "types", "rating", "user_ratings_total", "google_maps_url"]],
    ]
    tiled = exact_ntile(rows, 5, order, "demand_bucket")
    return tiled.withColumn(
        "demand_category", labels.demand_tier(F.col("name"), F.col("demand_bucket"), (2, 3))
    )


def dim_garages(stg: DataFrame) -> DataFrame:
    """Latest attributes of each garage (ties kept) with first and last day seen."""
    seen = stg.groupBy("location_id").agg(
        F.date_trunc("day", F.min("scrape_datetime_cet")).alias("first_seen_date"),
        F.date_trunc("day", F.max("scrape_datetime_cet")).alias("last_seen_date"),
    )
    latest = latest_rows(stg, "location_id", "scrape_datetime_cet").join(seen, "location_id")
    return latest.select(
        "location_id",
        "country",
        "city",
        "name",
        "latitude",
        "longitude",
        geo.geo_point(F.col("longitude"), F.col("latitude")).alias("geom"),
        "first_seen_date",
        "last_seen_date",
    )


def dim_places(candidates: DataFrame) -> DataFrame:
    """One row per attribute version of a parking place with first and last fetch."""
    keys = ["place_id", "name", "address", "lat", "lng", "google_maps_url"]
    versions = candidates.groupBy(*keys).agg(
        F.min("fetched_at").alias("first_seen_date"), F.max("fetched_at").alias("last_seen_date")
    )
    return versions.select(
        *keys, geo.geo_point(F.col("lng"), F.col("lat")).alias("geom"), "first_seen_date", "last_seen_date"
    )


def fact_garages(stg: DataFrame) -> DataFrame:
    """Every staged snapshot with a recomputed, unrounded hourly price."""
    return stg.select(
        "location_id",
        "scrape_datetime_cet",
        "parking_from_cet",
        "parking_to_cet",
        "price_cost",
        "parking_duration_hours",
        F.try_divide(F.col("price_cost"), F.col("parking_duration_hours")).alias("hourly_price"),
        "available_spaces",
        "total_spaces",
        labels.utilization_rate(F.col("total_spaces"), F.col("available_spaces")).alias("utilization_rate"),
    )


def fact_parking_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.select("place_id", "rating", "user_ratings_total", "demand_score", "demand_category")


def mart_price_comparison_v1(dim: DataFrame, fact: DataFrame, fact_tariffs_df: DataFrame) -> DataFrame:
    """Latest snapshot of each garage against every containing zone's tariff, with
    strict utilization bounds (0 and 1 excluded), cost and window end."""
    latest = latest_rows(fact, "location_id", "scrape_datetime_cet")
    rows = latest.join(dim.select("location_id", "name", "city", "country", "latitude", "longitude", "geom"), "location_id")
    rows = rows.where(
        (F.col("utilization_rate") > 0.0) & (F.col("utilization_rate") < 1.0) & (F.col("hourly_price") <= MAX_HOURLY_PRICE)
    )
    rows = rows.withColumn("_px", F.col("geom.lng")).withColumn("_py", F.col("geom.lat"))
    zoned = left_zone_join(rows, ("_px", "_py"), fact_tariffs_df, ["zone_id", "hourly_rate"])
    gap = F.col("hourly_price") - F.col("hourly_rate")
    return zoned.select(
        times.utc_date(F.col("scrape_datetime_cet")).alias("scrape_date"),
        "parking_from_cet",
        "parking_to_cet",
        "name",
        "location_id",
        "city",
        "country",
        "latitude",
        "longitude",
        "utilization_rate",
        "price_cost",
        "hourly_price",
        "available_spaces",
        "total_spaces",
        "zone_id",
        F.col("hourly_rate").alias("public_hourly_price"),
        gap.alias("price_gap"),
        labels.price_position(gap).alias("price_position"),
    )


def mart_nearest_garage_v1(dim_garages_df: DataFrame, dim_places_df: DataFrame, fact_candidates: DataFrame) -> DataFrame:
    """Every parking candidate place with its quintile demand category and nearest
    garage. Repeat fetches collapse to the pair with the highest score, then rating,
    reviews and latest last-seen time; remaining ties are broken by the other
    columns so the result is deterministic."""
    pairs = fact_candidates.join(dim_places_df, "place_id")
    order = F.struct(
        F.col("demand_score"),
        F.col("rating"),
        F.col("user_ratings_total"),
        F.col("last_seen_date"),
        F.col("demand_category"),
        F.col("name"),
        F.col("address"),
        F.col("lat"),
        F.col("lng"),
        F.col("google_maps_url"),
        F.col("geom"),
    )
    best = pairs.groupBy("place_id").agg(F.max(order).alias("_b")).select("place_id", "_b.*")
    if dim_garages_df.where(F.col("geom").isNotNull()).isEmpty():
        best = best.where(F.lit(False))
    queries = best.select(
        F.col("place_id").alias("q_id"), F.col("geom.lng").alias("_qx"), F.col("geom.lat").alias("_qy")
    )
    near = nearest_garages(queries, dim_garages_df, "q_id")
    rows = best.join(near, best["place_id"] == near["q_id"], "left")
    dist = F.col("distance_m")
    return rows.select(
        "place_id",
        F.col("name").alias("google_place_name"),
        F.col("address").alias("google_place_address"),
        F.col("lat").alias("google_lat"),
        F.col("lng").alias("google_lng"),
        "google_maps_url",
        F.col("rating").alias("google_rating"),
        F.col("user_ratings_total").alias("google_reviews"),
        "demand_score",
        "demand_category",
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


def garage_zone_prices(stg: DataFrame, stg_tariffs: DataFrame, low: float = 0.8, high: float = 1.2) -> DataFrame:
    """Every snapshot against every tariff row of each zone containing it, with a
    cheap/fair/expensive band (the whole window's cost against the hourly rate, as
    the source compares them) and the distance to the zone centre."""
    zoned = left_zone_join(
        stg, ("longitude", "latitude"), stg_tariffs, ["zone_id", "hourly_rate", "periode", "days", "zone_lat", "zone_lng"]
    )
    return zoned.select(
        "location_id",
        F.col("name").alias("parkbee_name"),
        "city",
        "country",
        F.col("latitude").alias("parkbee_lat"),
        F.col("longitude").alias("parkbee_lng"),
        F.col("price_cost").alias("parkbee_price_per_hour"),
        "available_spaces",
        "total_spaces",
        "scrape_datetime_cet",
        "zone_id",
        F.col("hourly_rate").alias("city_price_per_hour"),
        F.col("periode").alias("valid_period"),
        F.col("days").alias("valid_days"),
        geo.haversine_m(F.col("longitude"), F.col("latitude"), F.col("zone_lng"), F.col("zone_lat")).alias(
            "distance_to_zone_center"
        ),
        labels.price_band(F.col("price_cost"), F.col("hourly_rate"), low, high).alias("price_position"),
    )


# Reference SQL (DuckDB) over the raw inputs registered as views under their file
# names; times are compared as UTC wall-clock values.

STAGE_GARAGES_V1_SQL = """
SELECT id AS location_id, name, latitude, longitude,
       address.city AS city, address.country AS country,
       pricingAndAvailability.pricing.cost AS price_cost,
       pricingAndAvailability.pricing.currency AS price_currency,
       pricingAndAvailability.availability.availableSpaces AS available_spaces,
       pricingAndAvailability.availability.totalSpaces AS total_spaces,
       timezone('UTC', scrape_datetime) AS scrape_datetime_cet,
       timezone('UTC', parking_from) AS parking_from_cet,
       timezone('UTC', parking_to) AS parking_to_cet,
       parking_duration_hours, hourly_price
FROM garage_snapshots
WHERE id IS NOT NULL
"""

BUILD_FACT_GARAGES_SQL = f"""
SELECT location_id, scrape_datetime_cet, parking_from_cet, parking_to_cet, price_cost, parking_duration_hours,
       price_cost / nullif(parking_duration_hours, 0) AS hourly_price, available_spaces, total_spaces,
       CASE WHEN total_spaces > 0 THEN (total_spaces - available_spaces)::DOUBLE / total_spaces END AS utilization_rate
FROM ({STAGE_GARAGES_V1_SQL})
"""

BUILD_DIM_GARAGES_SQL = f"""
WITH s AS ({STAGE_GARAGES_V1_SQL}),
seen AS (
  SELECT location_id, date_trunc('day', min(scrape_datetime_cet))::TIMESTAMP AS first_seen_date,
         date_trunc('day', max(scrape_datetime_cet))::TIMESTAMP AS last_seen_date
  FROM s GROUP BY location_id
)
SELECT s.location_id, s.country, s.city, s.name, s.latitude, s.longitude,
       CASE WHEN s.longitude BETWEEN -180 AND 180 AND s.latitude BETWEEN -90 AND 90
            THEN {{'lng': s.longitude, 'lat': s.latitude}} END AS geom,
       seen.first_seen_date, seen.last_seen_date
FROM s JOIN (SELECT location_id, max(scrape_datetime_cet) AS m FROM s GROUP BY location_id) x
  ON s.location_id = x.location_id AND s.scrape_datetime_cet = x.m
JOIN seen ON s.location_id = seen.location_id
"""

STAGE_PARKING_CANDIDATES_SQL = """
WITH rows AS (
  SELECT place_id, name, address, lat, lng,
         CASE WHEN lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 THEN {'lng': lng, 'lat': lat} END AS geom,
         types, rating, user_ratings_total, timezone('UTC', fetched_at) AS fetched_at, google_maps_url,
         user_ratings_total * rating AS demand_score
  FROM place_fetches
  WHERE contains(lower(types), 'parking')
), tiled AS (
  SELECT *, ntile(5) OVER (ORDER BY demand_score DESC NULLS LAST, fetched_at, place_id, name, address, lat, lng,
                                   types, rating, user_ratings_total, google_maps_url)::BIGINT AS demand_bucket
  FROM rows
)
SELECT *, CASE WHEN name IN ('Parkeergarage De Opgang', 'Markenhoven', 'Parking Panorama', 'Parking Place Eugène Flagey')
                    THEN 'High - Recommended'
               WHEN demand_bucket = 1 THEN 'High' WHEN demand_bucket IN (2, 3) THEN 'Medium' ELSE 'Low' END
            AS demand_category
FROM tiled
"""

BUILD_DIM_PLACES_SQL = f"""
SELECT place_id, name, address, lat, lng, google_maps_url,
       CASE WHEN lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 THEN {{'lng': lng, 'lat': lat}} END AS geom,
       min(fetched_at) AS first_seen_date, max(fetched_at) AS last_seen_date
FROM ({STAGE_PARKING_CANDIDATES_SQL})
GROUP BY place_id, name, address, lat, lng, google_maps_url
"""

BUILD_FACT_PARKING_CANDIDATES_SQL = f"""
SELECT place_id, rating, user_ratings_total, demand_score, demand_category FROM ({STAGE_PARKING_CANDIDATES_SQL})
"""

MART_NEAREST_GARAGE_V1_SQL = f"""
WITH f AS ({BUILD_FACT_PARKING_CANDIDATES_SQL}), d AS ({BUILD_DIM_PLACES_SQL}), g AS ({BUILD_DIM_GARAGES_SQL}),
pairs AS (
  SELECT f.place_id, f.rating, f.user_ratings_total, f.demand_score, f.demand_category,
         d.name, d.address, d.lat, d.lng, d.google_maps_url, d.geom, d.last_seen_date
  FROM f JOIN d ON f.place_id = d.place_id
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY
      demand_score DESC NULLS LAST, rating DESC NULLS LAST, user_ratings_total DESC NULLS LAST,
      last_seen_date DESC NULLS LAST, demand_category DESC NULLS LAST, name DESC NULLS LAST,
      address DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST, google_maps_url DESC NULLS LAST,
      geom.lng DESC NULLS LAST, geom.lat DESC NULLS LAST) AS rn
    FROM pairs) WHERE rn = 1
), garages AS (SELECT * FROM g WHERE geom IS NOT NULL),
near AS (
  SELECT * FROM (
    SELECT b.place_id, g.location_id AS g_id, g.name AS g_name, g.city AS g_city, g.country AS g_country,
           g.latitude AS g_lat, g.longitude AS g_lng,
           2 * 6371008.8 * asin(sqrt(least(1.0,
              pow(sin(radians(g.geom.lat - b.geom.lat) / 2), 2)
              + cos(radians(b.geom.lat)) * cos(radians(g.geom.lat)) * pow(sin(radians(g.geom.lng - b.geom.lng) / 2), 2)))) AS dist
    FROM best b, garages g WHERE b.geom IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY place_id
    ORDER BY dist, g_id, g_name NULLS FIRST, g_city NULLS FIRST, g_country NULLS FIRST, g_lat NULLS FIRST, g_lng NULLS FIRST) = 1
)
SELECT b.place_id, b.name AS google_place_name, b.address AS google_place_address, b.lat AS google_lat, b.lng AS google_lng,
       b.google_maps_url, b.rating AS google_rating, b.user_ratings_total AS google_reviews, b.demand_score,
       b.demand_category, n.g_id AS parkbee_location_id, n.g_name AS parkbee_name, n.g_city AS parkbee_city,
       n.g_country AS parkbee_country, n.g_lat AS parkbee_lat, n.g_lng AS parkbee_lng, n.dist AS distance_meters,
       n.dist / 1000 AS distance_km,
       CASE WHEN n.dist <= 100 THEN '0–100m (Very Close)' WHEN n.dist <= 300 THEN '100–300m (Close)'
            WHEN n.dist <= 500 THEN '300–500m (Walkable)' WHEN n.dist <= 1000 THEN '0.5–1 km (Slightly Far)'
            ELSE '> 1 km (Far)' END AS distance_category,
       CASE WHEN contains(lower(b.name), 'parkbee') THEN 'Yes' ELSE 'No' END AS on_parkbee
FROM best b LEFT JOIN near n ON b.place_id = n.place_id
WHERE EXISTS (SELECT 1 FROM garages)
"""
