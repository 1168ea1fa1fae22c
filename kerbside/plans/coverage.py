"""Reports on holes: hours that few garages cover, and garages that no tariff zone covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import times
from kerbside.operators.spatial import zone_matches
from kerbside.plans.model_set import GARAGE_PLATFORM, zone_geometries

TARIFF_CITY = "amsterdam"


def ranked_coverage(trend: DataFrame) -> DataFrame:
    """Every hour of each country from its first to its last, fewest garages first.

    ``trend`` is the price trend mart. Hours without any garage are included, NULL is a country of its own.
    """
    rows = trend.where(F.col("parking_from_cet").isNotNull()).select(
        "country", "location_id", F.floor(F.unix_micros("parking_from_cet") / 3_600_000_000).alias("hour"))
    found = rows.groupBy("country", "hour").agg(F.countDistinct("location_id").alias("locations"))
    countries = rows.groupBy("country").agg(
        F.countDistinct("location_id").alias("country_locations"), F.min("hour").alias("_first"), F.max("hour").alias("_last"))
    hours = countries.select("country", "country_locations", F.explode(F.sequence("_first", "_last")).alias("hour"))
    same = hours["country"].eqNullSafe(found["country"]) & (hours["hour"] == found["hour"])
    counted = hours.join(found, same, "left").select(
        hours["country"], F.timestamp_seconds(hours["hour"] * 3600).alias("_time"), F.coalesce("locations", F.lit(0)).cast("bigint").alias("locations"), "country_locations")
    return counted.select(
        "country",
        times.utc_date(F.col("_time")).alias("parking_date"),
        times.utc_hour(F.col("_time")).alias("parking_from_hour"),
        "locations",
        "country_locations",
        F.try_divide("locations", "country_locations").alias("coverage"),
        F.rank().over(Window.partitionBy("country").orderBy("locations")).cast("bigint").alias("coverage_rank"),
    ).orderBy("country", "coverage_rank", "parking_date", "parking_from_hour")


def zone_coverage_gaps(dim: DataFrame, raw_tariffs: DataFrame, city: str = TARIFF_CITY) -> DataFrame:
    """Garages of the tariff city whose point no usable zone strictly contains."""
    garages = dim.where(
        (F.col("platform") == GARAGE_PLATFORM) & F.col("geom").isNotNull() & (F.lower(F.regexp_replace("city", r"^\s+|\s+$", "")) == city)
    ).select("location_id", "name", F.col("geom.lng").alias("longitude"), F.col("geom.lat").alias("latitude")).distinct()
    zones = zone_geometries(raw_tariffs).where(F.col("geom").isNotNull()).select("zone_id", "geom")
    points = garages.select(F.col("longitude").alias("_x"), F.col("latitude").alias("_y")).distinct()
    covered = zone_matches(points, zones, ("_x", "_y"), "geom", ["zone_id"]).select("_x", "_y").distinct()
    inside = (garages["longitude"] == covered["_x"]) & (garages["latitude"] == covered["_y"])
    return garages.join(covered, inside, "left_anti").select("location_id", "name", "latitude", "longitude")
