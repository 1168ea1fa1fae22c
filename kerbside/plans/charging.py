"""The charging star: latest place fetches (ties kept), a rating fact, a descriptive
dimension and a per-keyword rating summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import labels, times
from kerbside.operators.latest import latest_rows


def stage_charging(raw_places: DataFrame) -> DataFrame:
    """Rows at the greatest fetch time of their place, ties and repeats kept, with a
    brand from charging-station names and the fetch day."""
    latest = latest_rows(raw_places, "place_id", "fetched_at")
    return latest.select(
        "place_id",
        times.utc_date(F.col("fetched_at")).alias("fetched_at"),
        "name",
        labels.charging_brand(F.col("name")).alias("brand"),
        "address",
        "lat",
        "lng",
        "google_maps_url",
        "search_keyword",
        "search_radius_m",
        "types",
        "rating",
        "user_ratings_total",
    )


def fact_charging(stg: DataFrame) -> DataFrame:
    return stg.select("place_id", "rating", "user_ratings_total")


def dim_charging(stg: DataFrame) -> DataFrame:
    return stg.select(
        "place_id", "fetched_at", "name", "brand", "address", "lat", "lng", "google_maps_url", "search_keyword", "types"
    )


def mart_charging_summary(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per search keyword: distinct places, summed ratings and reviews, and their ratio.

    Every dimension row meets every fact row of its place, so a place with k tied
    latest rows counts k x k times in the sums. ``average_rating`` is a ratio of
    sums rounded half away from zero, NULL when the divisor is 0 or NULL.
    """
    joined = dim.select("place_id", "search_keyword").join(fact, "place_id")
    summary = joined.groupBy("search_keyword").agg(
        F.countDistinct("place_id").alias("places"),
        F.sum("rating").alias("rating"),
        F.sum("user_ratings_total").alias("user_ratings_total"),
    )
    return summary.withColumn(
        "average_rating", F.round(F.try_divide(F.col("rating"), F.col("user_ratings_total").cast("double")), 1)
    )


# Reference SQL (DuckDB) over the raw inputs registered as views under their file names.

STAGE_CHARGING_SQL = """
SELECT p.place_id, timezone('UTC', p.fetched_at)::DATE AS fetched_at, p.name,
       CASE WHEN lower(p.name) LIKE '%charging%station%' THEN string_split(p.name, ' ')[1] END AS brand,
       p.address, p.lat, p.lng, p.google_maps_url, p.search_keyword, p.search_radius_m, p.types, p.rating,
       p.user_ratings_total
FROM place_fetches p
JOIN (SELECT place_id, max(fetched_at) AS m FROM place_fetches GROUP BY place_id) x
  ON p.place_id = x.place_id AND p.fetched_at = x.m
"""

BUILD_FACT_CHARGING_SQL = f"SELECT place_id, rating, user_ratings_total FROM ({STAGE_CHARGING_SQL})"

BUILD_DIM_CHARGING_SQL = f"""
SELECT place_id, fetched_at, name, brand, address, lat, lng, google_maps_url, search_keyword, types
FROM ({STAGE_CHARGING_SQL})
"""

MART_CHARGING_SUMMARY_SQL = f"""
SELECT d.search_keyword, count(DISTINCT d.place_id)::BIGINT AS places, sum(f.rating) AS rating,
       sum(f.user_ratings_total)::BIGINT AS user_ratings_total,
       round(sum(f.rating) / nullif(sum(f.user_ratings_total), 0), 1) AS average_rating
FROM ({BUILD_DIM_CHARGING_SQL}) d JOIN ({BUILD_FACT_CHARGING_SQL}) f ON d.place_id = f.place_id
GROUP BY d.search_keyword
"""
