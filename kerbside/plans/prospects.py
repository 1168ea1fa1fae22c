"""Car parks that the garage operator could approach next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import geo
from kerbside.operators.spatial import radius_pairs, zone_matches

OFFICE_RADIUS_M = 500.0


def site_prospects(nearest_mart: DataFrame, dim: DataFrame, stg_tariffs: DataFrame, radius_m: float = OFFICE_RADIUS_M) -> DataFrame:
    """Every car park the operator does not run yet, with its demand, nearest garage, the
    other offices around it and the range of street rates at its place."""
    point = geo.geo_point(F.col("google_lng"), F.col("google_lat"))
    sites = nearest_mart.where("on_parkbee = 'No'").select("*", point["lng"].alias("_x"), point["lat"].alias("_y"))
    centres = sites.select("location_id", "_x", "_y")
    offices = dim.where("location_type = 'office' and geom is not null").select(
        F.col("location_id").alias("_office"), F.col("geom.lng").alias("_ox"), F.col("geom.lat").alias("_oy"))
    around = radius_pairs(centres, offices, radius_m, ("_x", "_y"), ("_ox", "_oy")).where("location_id <> _office")
    counts = around.groupBy("location_id").agg(F.count(F.lit(1)).alias("_offices"))
    places = centres.select(F.col("_x").alias("_zx"), F.col("_y").alias("_zy")).distinct()
    rates = zone_matches(places, stg_tariffs.select("geom", "hourly_rate").distinct(), ("_zx", "_zy"), "geom", ["hourly_rate"])
    ranges = rates.groupBy("_zx", "_zy").agg(F.min("hourly_rate").alias("min_street_rate"), F.max("hourly_rate").alias("max_street_rate"))
    return (
        sites.join(counts, "location_id", "left")
        .join(ranges, (sites["_x"] == ranges["_zx"]) & (sites["_y"] == ranges["_zy"]), "left")
        .select(
            "location_id",
            F.col("google_place_name").alias("place_name"),
            F.col("google_lat").alias("latitude"),
            F.col("google_lng").alias("longitude"),
            "demand_score",
            "demand_category",
            F.col("parkbee_location_id").alias("nearest_garage_id"),
            F.col("distance_meters").alias("nearest_garage_m"),
            F.coalesce("_offices", F.lit(0)).cast("bigint").alias("offices_500m"),
            "min_street_rate",
            "max_street_rate",
        )
    )
