"""Analyses built on the staged and warehouse tables: occupancy and price profiles,
price changes, street-price positions, zone summaries, rating changes, moves,
outliers, stale garages, charging supply and spatial lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import geo, labels, times
from kerbside.operators.farthest import greatest_distances
from kerbside.operators.quantiles import exact_median, exact_quantiles
from kerbside.operators.sequence import with_previous
from kerbside.operators.spatial import left_zone_join, nearest, radius_pairs, zone_matches
from kerbside.plans.model_set import (
    BUILD_DIM_LOCATION_SQL,
    GARAGE_PLATFORM,
    MART_NEAREST_GARAGE_SQL,
    PLACE_PLATFORM,
    STAGE_GARAGES_SQL,
    STAGE_PLACES_SQL,
)

HIGH_DEMAND = ["High", "High - Recommended"]

# Tasks that share the rows of one task that reads files, where whole rows are kept in memory.
READ_SPREAD = 8


def garage_hourly_utilization(stg: DataFrame) -> DataFrame:
    """Occupancy per garage, weekday and hour of the window start (exact repeats once)."""
    keys = ["location_id", "parking_from_weekday", "parking_from_hour"]
    rows = stg.where(F.col("parking_from_cet").isNotNull() & F.col("utilization_rate").between(0.0, 1.0))
    # Packed files hold millions of snapshots for each task that reads them. Spread over more tasks before
    # repeats are looked for, they need less memory at once, and repeats share their group.
    tasks = max(READ_SPREAD * stg.rdd.getNumPartitions(), int(stg.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, *keys).distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("utilization_rate").alias("avg_utilization"),
        F.max("utilization_rate").alias("max_utilization"),
    )


def garage_price_changes(stg: DataFrame) -> DataFrame:
    """Every change of a garage's hourly price between consecutive snapshots of the
    same window length, ordered by scrape time, window start and price."""
    needed = ["location_id", "scrape_datetime_cet", "parking_from_cet", "parking_duration_hours", "hourly_price"]
    rows = stg.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in needed))).select(*needed).distinct()
    seq = with_previous(
        rows,
        ["location_id", "parking_duration_hours"],
        ["scrape_datetime_cet", "parking_from_cet", "hourly_price"],
        ["hourly_price"],
    )
    changed = seq.where(F.col("_prev").isNotNull() & (F.col("_prev.hourly_price") != F.col("hourly_price")))
    return changed.select(
        "location_id",
        "parking_duration_hours",
        F.col("scrape_datetime_cet").alias("changed_at"),
        F.col("_prev.hourly_price").alias("old_price"),
        F.col("hourly_price").alias("new_price"),
    )


def _zone_shapes(stg_tariffs: DataFrame) -> DataFrame:
    """Distinct (zone_id, geometry) with its least and greatest parsed rate."""
    return stg_tariffs.where(F.col("geom").isNotNull()).groupBy("zone_id", "geom").agg(
        F.min("hourly_rate").alias("min_rate"), F.max("hourly_rate").alias("max_rate")
    )


def _point_street_rates(stg: DataFrame, stg_tariffs: DataFrame) -> DataFrame:
    """Least rate of the zones containing each distinct garage point."""
    points = stg.select(F.col("longitude").alias("_x"), F.col("latitude").alias("_y")).distinct()
    hits = zone_matches(points, _zone_shapes(stg_tariffs), ("_x", "_y"), "geom", ["min_rate"])
    return hits.groupBy("_x", "_y").agg(F.min("min_rate").alias("street_rate"))


def city_price_position_daily(stg: DataFrame, stg_tariffs: DataFrame) -> DataFrame:
    """Per city and day: snapshots cheaper or dearer than the cheapest street tariff
    where they stand."""
    rows = stg.where(F.col("hourly_price").isNotNull() & F.col("scrape_datetime_cet").isNotNull())
    rates = _point_street_rates(rows, stg_tariffs)
    j = rows.join(rates, (rows["longitude"] == rates["_x"]) & (rows["latitude"] == rates["_y"]), "left")
    price, rate = F.col("hourly_price"), F.col("street_rate")
    return j.groupBy("city", times.utc_date(F.col("scrape_datetime_cet")).alias("scrape_date")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(price < rate).alias("garage_cheaper"),
        F.count_if(price > rate).alias("street_cheaper"),
        F.count_if(price == rate).alias("equal"),
        F.count_if(rate.isNull()).alias("no_street_rate"),
        F.avg(F.when(rate.isNotNull(), price - rate)).alias("avg_gap"),
    )


def zone_price_summary(stg: DataFrame, stg_tariffs: DataFrame) -> DataFrame:
    """Per zone: rate range and the garage snapshots and prices found inside it."""
    shapes = _zone_shapes(stg_tariffs)
    rows = stg.where(F.col("hourly_price").isNotNull())
    points = rows.select(F.col("longitude").alias("_x"), F.col("latitude").alias("_y")).distinct()
    hits = zone_matches(points, shapes.select("zone_id", "geom"), ("_x", "_y"), "geom", ["zone_id"]).distinct()
    inside = rows.join(hits, (rows["longitude"] == hits["_x"]) & (rows["latitude"] == hits["_y"]))
    per_zone = inside.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.countDistinct("location_id").alias("garages"),
        F.avg("hourly_price").alias("avg_hourly_price"),
    )
    rates = shapes.groupBy("zone_id").agg(F.min("min_rate").alias("min_rate"), F.max("max_rate").alias("max_rate"))
    out = rates.join(per_zone, "zone_id", "left")
    return out.select(
        "zone_id",
        "min_rate",
        "max_rate",
        F.coalesce(F.col("snapshots"), F.lit(0)).cast("bigint").alias("snapshots"),
        F.coalesce(F.col("garages"), F.lit(0)).cast("bigint").alias("garages"),
        "avg_hourly_price",
    )


def place_rating_changes(raw_places: DataFrame) -> DataFrame:
    """Rating and review count at first and last fetch of places fetched at two or
    more distinct times."""
    row = F.struct("fetched_at", "rating", "user_ratings_total")
    by_reviews = [F.col("user_ratings_total"), F.col("rating")]
    agg = raw_places.groupBy("place_id").agg(
        F.countDistinct("fetched_at").alias("_times"),
        F.max_by(row, F.struct((-F.unix_micros("fetched_at")).alias("t"), *by_reviews)).alias("_first"),
        F.max_by(row, F.struct(F.col("fetched_at").alias("t"), *by_reviews)).alias("_last"),
    )
    out = agg.where(F.col("_times") >= 2)
    return out.select(
        "place_id",
        F.col("_first.fetched_at").alias("first_fetched_at"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
        F.col("_first.rating").alias("rating_first"),
        F.col("_last.rating").alias("rating_last"),
        F.col("_first.user_ratings_total").alias("reviews_first"),
        F.col("_last.user_ratings_total").alias("reviews_last"),
        (F.col("_last.user_ratings_total") - F.col("_first.user_ratings_total")).alias("reviews_gained"),
    )


def garage_moves(stg: DataFrame) -> DataFrame:
    """Garages reported at two or more distinct positions, with the greatest
    distance between any two of them. Pairs are formed among a garage's distinct
    positions only (never its snapshots), each unordered pair once."""
    pos = stg.where(
        F.col("location_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("location_id", "latitude", "longitude").distinct()
    counts = pos.groupBy("location_id").agg(F.count(F.lit(1)).alias("positions")).where(F.col("positions") >= 2)
    moved = pos.join(counts.select("location_id"), "location_id", "left_semi")
    a = moved.select("location_id", F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lng"))
    b = moved.select("location_id", F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lng"))
    pairs = a.join(b, "location_id").where(F.struct("a_lat", "a_lng") < F.struct("b_lat", "b_lng"))
    shift = pairs.groupBy("location_id").agg(
        F.max(geo.haversine_m(F.col("a_lng"), F.col("a_lat"), F.col("b_lng"), F.col("b_lat"))).alias("max_shift_m")
    )
    return counts.join(shift, "location_id").select("location_id", F.col("positions").cast("bigint"), "max_shift_m")


def garage_moves_hull(stg: DataFrame) -> DataFrame:
    """The rows of ``garage_moves``, found from the outlines of the positions instead of
    all pairs, so that a garage may have very many."""
    moved = greatest_distances(stg, "location_id")
    return moved.select("location_id", F.col("n").alias("positions"), F.col("metres").alias("max_shift_m"))


def price_outlier_snapshots(stg: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Snapshots whose hourly price lies more than ``threshold`` robust z-scores
    (median and scaled median absolute deviation) from the garage's usual price."""
    rows = stg.where(F.col("location_id").isNotNull() & F.col("hourly_price").isNotNull())
    med = exact_median(rows, ["location_id"], "hourly_price", "median_price")
    dev = rows.select("location_id", "hourly_price").join(med, "location_id").withColumn(
        "_absdev", F.abs(F.col("hourly_price") - F.col("median_price"))
    )
    mad = exact_median(dev, ["location_id"], "_absdev", "mad")
    scored = rows.join(med, "location_id").join(mad, "location_id").where(F.col("mad") > 0)
    z = (F.col("hourly_price") - F.col("median_price")) / (F.lit(1.4826) * F.col("mad"))
    return scored.withColumn("robust_z", z).where(F.abs(F.col("robust_z")) > threshold).select(
        "location_id", "scrape_datetime_cet", "parking_from_cet", "hourly_price", "median_price", "robust_z"
    )


def stale_garages(stg: DataFrame, days: float = 7.0) -> DataFrame:
    """Garages whose last scrape is more than ``days`` before the latest scrape of all."""
    rows = stg.where(F.col("scrape_datetime_cet").isNotNull())
    per = rows.groupBy("location_id").agg(F.max("scrape_datetime_cet").alias("last_seen"), F.count(F.lit(1)).alias("snapshots"))
    latest = rows.select(F.max("scrape_datetime_cet")).scalar()
    since = (F.unix_micros(latest) - F.unix_micros("last_seen")).cast("double") / 8.64e10
    return per.withColumn("days_since", since).where(F.col("days_since") > days).select(
        "location_id", "last_seen", "snapshots", "days_since"
    )


def charging_connector_availability(stg_places: DataFrame) -> DataFrame:
    """Per connector type: stations, connectors, share of connectors free and mean power."""
    both = F.col("available_count").isNotNull() & F.col("total_count").isNotNull()
    agg = stg_places.where(F.col("connector_type").isNotNull()).groupBy("connector_type").agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum("total_count"), F.lit(0.0)).alias("connectors"),
        F.sum(F.when(both, F.col("available_count"))).alias("_free"),
        F.sum(F.when(both, F.col("total_count"))).alias("_total"),
        F.avg("power_kw").alias("avg_power_kw"),
    )
    return agg.select(
        "connector_type",
        "stations",
        "connectors",
        F.try_divide(F.col("_free"), F.col("_total")).alias("free_share"),
        "avg_power_kw",
    )


def weekly_city_price_index(stg: DataFrame) -> DataFrame:
    """Median and 90th-percentile hourly price per city and ISO week (Monday start)."""
    rows = stg.where(F.col("scrape_datetime_cet").isNotNull() & F.col("hourly_price").between(0.0, 20.0)).withColumn(
        "week_start", F.to_date(F.date_trunc("week", F.col("scrape_datetime_cet")))
    )
    counts = rows.groupBy("city", "week_start").agg(
        F.count(F.lit(1)).alias("snapshots"), F.countDistinct("location_id").alias("garages")
    )
    quant = exact_quantiles(rows, ["city", "week_start"], "hourly_price", {"p90_price": 0.9}, median="median_price")
    joined = counts.join(quant, [counts["city"].eqNullSafe(quant["city"]), counts["week_start"] == quant["week_start"]])
    return joined.select(counts["city"], counts["week_start"], "snapshots", "garages", "median_price", "p90_price")


def garage_availability_daily(stg: DataFrame) -> DataFrame:
    """Per garage and scrape day: snapshots, least, greatest and mean free spaces and
    full-garage snapshots."""
    rows = stg.where(F.col("location_id").isNotNull() & F.col("scrape_datetime_cet").isNotNull())
    return rows.groupBy("location_id", times.utc_date(F.col("scrape_datetime_cet")).alias("scrape_date")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("available_spaces").alias("min_available"),
        F.max("available_spaces").alias("max_available"),
        F.avg("available_spaces").alias("avg_available"),
        F.count_if((F.col("available_spaces") == 0) & (F.col("total_spaces") > 0)).alias("full_snapshots"),
    )


def charging_brand_summary(stg_places: DataFrame) -> DataFrame:
    """Per charging brand: current stations, average rating and total reviews."""
    rows = stg_places.where(F.col("location_type") == "charging station").withColumn(
        "brand", labels.charging_brand(F.col("name"))
    )
    return rows.groupBy("brand").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count("rating").alias("rated_stations"),
        F.avg("rating").alias("avg_rating"),
        F.coalesce(F.sum("user_ratings_total"), F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce(F.sum("total_count"), F.lit(0.0)).alias("total_connectors"),
    )


def _garage_points(dim: DataFrame) -> DataFrame:
    """Distinct (location_id, geom) of garages, with a key unique per pair."""
    g = dim.where(F.col("platform") == GARAGE_PLATFORM).select("location_id", "geom").distinct()
    key = F.concat_ws("|", F.col("location_id"), F.col("geom.lng").cast("string"), F.col("geom.lat").cast("string"))
    return g.withColumn("_qk", key)


def nearest_charging_station_per_garage(dim: DataFrame) -> DataFrame:
    """For each garage position, the nearest charging station and its distance."""
    garages = _garage_points(dim)
    stations = dim.where((F.col("location_type") == "charging station") & F.col("geom").isNotNull()).select(
        F.col("location_id").alias("station_location_id"),
        F.col("name").alias("station_name"),
        F.col("geom.lng").alias("_tx"),
        F.col("geom.lat").alias("_ty"),
    )
    queries = garages.select("_qk", F.col("geom.lng").alias("_qx"), F.col("geom.lat").alias("_qy"))
    best = nearest(queries, stations, "_qk", ("_qx", "_qy"), "station_location_id", ("_tx", "_ty"), ["station_name"])
    return garages.join(best, "_qk", "left").select(
        F.col("location_id").alias("garage_location_id"),
        "station_location_id",
        "station_name",
        F.col("distance_m").alias("distance_meters"),
    )


def garage_catchment_demand(mart: DataFrame) -> DataFrame:
    """For each garage, the parking places that have it as nearest garage and their demand."""
    rows = mart.where(F.col("parkbee_location_id").isNotNull())
    agg = rows.groupBy("parkbee_location_id").agg(
        F.count(F.lit(1)).alias("places"),
        F.sum("demand_score").alias("total_demand"),
        F.count_if(F.col("demand_category").isin(*HIGH_DEMAND)).alias("high_demand_places"),
    )
    med = exact_median(rows, ["parkbee_location_id"], "distance_meters", "median_distance_m")
    return agg.join(med, "parkbee_location_id", "left")


def match_places_to_garages(stg_places: DataFrame, dim: DataFrame, max_m: float = 100.0) -> DataFrame:
    """Link places carrying the operator's name to their nearest garage within ``max_m``."""
    places = stg_places.where(F.col("location_type") == "parking_parkbee").select("location_id", "geom")
    garages = _garage_points(dim).where(F.col("geom").isNotNull()).select(
        F.col("location_id").alias("garage_location_id"), F.col("geom.lng").alias("_tx"), F.col("geom.lat").alias("_ty")
    )
    queries = places.select(
        F.col("location_id").alias("_qk"), F.col("geom.lng").alias("_qx"), F.col("geom.lat").alias("_qy")
    ).distinct()
    best = nearest(queries, garages, "_qk", ("_qx", "_qy"), "garage_location_id", ("_tx", "_ty"), [])
    j = places.join(best, places["location_id"] == best["_qk"], "left")
    return j.select(
        F.col("location_id").alias("place_location_id"),
        "garage_location_id",
        F.col("distance_m").alias("distance_meters"),
        F.coalesce(F.col("distance_m") <= max_m, F.lit(False)).alias("matched"),
    )


def places_in_tariff_zones(stg_places: DataFrame, stg_tariffs: DataFrame) -> DataFrame:
    """Each current place with the tariff rows of every zone containing it."""
    rows = stg_places.select("location_id", "location_type", F.col("geom.lng").alias("_x"), F.col("geom.lat").alias("_y"))
    zoned = left_zone_join(rows, ("_x", "_y"), stg_tariffs, ["zone_id", "hourly_rate", "periode", "days"])
    return zoned.select("location_id", "location_type", "zone_id", "hourly_rate", "periode", "days")


def garage_place_pairs_within_radius(dim: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """All (garage, place) pairs of current locations at most ``radius_m`` apart."""
    garages = dim.where((F.col("platform") == GARAGE_PLATFORM) & F.col("geom").isNotNull()).select(
        F.col("location_id").alias("garage_location_id"), F.col("geom.lng").alias("_gx"), F.col("geom.lat").alias("_gy")
    )
    places = dim.where((F.col("platform") == PLACE_PLATFORM) & F.col("geom").isNotNull()).select(
        F.col("location_id").alias("place_location_id"),
        F.col("location_type").alias("place_location_type"),
        F.col("geom.lng").alias("_px"),
        F.col("geom.lat").alias("_py"),
    )
    pairs = radius_pairs(garages, places, radius_m, ("_gx", "_gy"), ("_px", "_py"), "distance_meters")
    return pairs.select("garage_location_id", "place_location_id", "place_location_type", "distance_meters")


# Reference SQL (DuckDB) over the raw inputs registered as views under their file
# names; staged tables are rebuilt inline from the model set's reference SQL.

_HAVERSINE = """2 * 6371008.8 * asin(sqrt(least(1.0,
    pow(sin(radians({lat2} - {lat1}) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2))))"""


def _hav(lng1: str, lat1: str, lng2: str, lat2: str) -> str:
    return _HAVERSINE.format(lng1=lng1, lat1=lat1, lng2=lng2, lat2=lat2)


GARAGE_HOURLY_UTILIZATION_SQL = f"""
SELECT location_id, parking_from_weekday, parking_from_hour, count(*)::BIGINT AS snapshots,
       avg(utilization_rate) AS avg_utilization, max(utilization_rate) AS max_utilization
FROM (SELECT DISTINCT * FROM ({STAGE_GARAGES_SQL})
      WHERE parking_from_cet IS NOT NULL AND utilization_rate BETWEEN 0 AND 1)
GROUP BY ALL
"""

GARAGE_PRICE_CHANGES_SQL = f"""
WITH r AS (
  SELECT DISTINCT location_id, scrape_datetime_cet, parking_from_cet, parking_duration_hours, hourly_price
  FROM ({STAGE_GARAGES_SQL})
  WHERE location_id IS NOT NULL AND scrape_datetime_cet IS NOT NULL AND parking_from_cet IS NOT NULL
    AND parking_duration_hours IS NOT NULL AND hourly_price IS NOT NULL
), s AS (
  SELECT *, lag(hourly_price) OVER (PARTITION BY location_id, parking_duration_hours
                                    ORDER BY scrape_datetime_cet, parking_from_cet, hourly_price) AS prev
  FROM r
)
SELECT location_id, parking_duration_hours, scrape_datetime_cet AS changed_at, prev AS old_price, hourly_price AS new_price
FROM s WHERE prev IS NOT NULL AND prev <> hourly_price
"""

PLACE_RATING_CHANGES_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY fetched_at, user_ratings_total DESC NULLS LAST, rating DESC NULLS LAST) AS a,
            row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, user_ratings_total DESC NULLS LAST, rating DESC NULLS LAST) AS z,
            count(DISTINCT fetched_at) OVER (PARTITION BY place_id) AS n
  FROM place_fetches
)
SELECT x.place_id, timezone('UTC', x.fetched_at) AS first_fetched_at, timezone('UTC', y.fetched_at) AS last_fetched_at,
       x.rating AS rating_first, y.rating AS rating_last, x.user_ratings_total AS reviews_first,
       y.user_ratings_total AS reviews_last, y.user_ratings_total - x.user_ratings_total AS reviews_gained
FROM f x JOIN f y ON x.place_id = y.place_id AND x.a = 1 AND y.z = 1
WHERE x.n >= 2
"""

STALE_GARAGES_SQL = f"""
WITH s AS (SELECT * FROM ({STAGE_GARAGES_SQL}) WHERE scrape_datetime_cet IS NOT NULL),
t AS (SELECT max(scrape_datetime_cet) AS t FROM s),
g AS (SELECT location_id, max(scrape_datetime_cet) AS last_seen, count(*)::BIGINT AS snapshots FROM s GROUP BY location_id)
SELECT location_id, last_seen, snapshots, (epoch_us(t.t) - epoch_us(last_seen)) / 8.64e10 AS days_since
FROM g, t WHERE (epoch_us(t.t) - epoch_us(last_seen)) / 8.64e10 > 7
"""

CHARGING_CONNECTOR_AVAILABILITY_SQL = f"""
SELECT connector_type, count(*)::BIGINT AS stations, coalesce(sum(total_count), 0) AS connectors,
       sum(CASE WHEN available_count IS NOT NULL AND total_count IS NOT NULL THEN available_count END)
         / nullif(sum(CASE WHEN available_count IS NOT NULL AND total_count IS NOT NULL THEN total_count END), 0) AS free_share,
       avg(power_kw) AS avg_power_kw
FROM ({STAGE_PLACES_SQL}) WHERE connector_type IS NOT NULL GROUP BY connector_type
"""

WEEKLY_CITY_PRICE_INDEX_SQL = f"""
WITH r AS (
  SELECT city, date_trunc('week', scrape_datetime_cet)::DATE AS week_start, location_id, hourly_price
  FROM ({STAGE_GARAGES_SQL}) WHERE scrape_datetime_cet IS NOT NULL AND hourly_price BETWEEN 0 AND 20
), o AS (
  SELECT *, row_number() OVER (PARTITION BY city, week_start ORDER BY hourly_price) AS pos,
            count(*) OVER (PARTITION BY city, week_start) AS n
  FROM r
)
SELECT city, week_start, count(*)::BIGINT AS snapshots, count(DISTINCT location_id)::BIGINT AS garages,
       median(hourly_price) AS median_price,
       max(CASE WHEN pos = greatest(ceil(0.9 * n), 1) THEN hourly_price END) AS p90_price
FROM o GROUP BY city, week_start
"""

GARAGE_AVAILABILITY_DAILY_SQL = f"""
SELECT location_id, scrape_datetime_cet::DATE AS scrape_date, count(*)::BIGINT AS snapshots,
       min(available_spaces) AS min_available, max(available_spaces) AS max_available,
       avg(available_spaces) AS avg_available,
       count(*) FILTER (WHERE available_spaces = 0 AND total_spaces > 0)::BIGINT AS full_snapshots
FROM ({STAGE_GARAGES_SQL}) WHERE location_id IS NOT NULL AND scrape_datetime_cet IS NOT NULL
GROUP BY ALL
"""

CHARGING_BRAND_SUMMARY_SQL = f"""
SELECT CASE WHEN lower(name) LIKE '%charging%station%' THEN string_split(name, ' ')[1] END AS brand,
       count(*)::BIGINT AS stations, count(rating)::BIGINT AS rated_stations, avg(rating) AS avg_rating,
       coalesce(sum(user_ratings_total), 0)::BIGINT AS reviews, coalesce(sum(total_count), 0) AS total_connectors
FROM ({STAGE_PLACES_SQL}) WHERE location_type = 'charging station' GROUP BY 1
"""

GARAGE_MOVES_SQL = f"""
WITH p AS (
  SELECT DISTINCT location_id, latitude, longitude FROM ({STAGE_GARAGES_SQL})
  WHERE location_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT a.location_id, count(DISTINCT (a.latitude, a.longitude))::BIGINT AS positions,
       max({_hav('a.longitude', 'a.latitude', 'b.longitude', 'b.latitude')}) AS max_shift_m
FROM p a JOIN p b ON a.location_id = b.location_id
GROUP BY a.location_id HAVING count(DISTINCT (a.latitude, a.longitude)) >= 2
"""

PRICE_OUTLIER_SNAPSHOTS_SQL = f"""
WITH r AS (SELECT * FROM ({STAGE_GARAGES_SQL}) WHERE location_id IS NOT NULL AND hourly_price IS NOT NULL),
m AS (SELECT location_id, median(hourly_price) AS median_price FROM r GROUP BY location_id),
d AS (SELECT r.location_id, median(abs(r.hourly_price - m.median_price)) AS mad
      FROM r JOIN m ON r.location_id = m.location_id GROUP BY r.location_id)
SELECT r.location_id, r.scrape_datetime_cet, r.parking_from_cet, r.hourly_price, m.median_price,
       (r.hourly_price - m.median_price) / (1.4826 * d.mad) AS robust_z
FROM r JOIN m ON r.location_id = m.location_id JOIN d ON r.location_id = d.location_id
WHERE d.mad > 0 AND abs((r.hourly_price - m.median_price) / (1.4826 * d.mad)) > 3.5
"""

GARAGE_PLACE_PAIRS_WITHIN_RADIUS_SQL = f"""
WITH d AS ({BUILD_DIM_LOCATION_SQL})
SELECT g.location_id AS garage_location_id, p.location_id AS place_location_id, p.location_type AS place_location_type,
       {_hav('g.geom.lng', 'g.geom.lat', 'p.geom.lng', 'p.geom.lat')} AS distance_meters
FROM d g JOIN d p ON g.platform = 'parkbee' AND p.platform = 'google'
WHERE g.geom IS NOT NULL AND p.geom IS NOT NULL
  AND {_hav('g.geom.lng', 'g.geom.lat', 'p.geom.lng', 'p.geom.lat')} <= 500
"""

NEAREST_CHARGING_STATION_PER_GARAGE_SQL = f"""
WITH d AS ({BUILD_DIM_LOCATION_SQL}),
g AS (SELECT DISTINCT location_id, geom FROM d WHERE platform = 'parkbee'),
s AS (SELECT location_id, name, geom FROM d WHERE location_type = 'charging station' AND geom IS NOT NULL),
p AS (
  SELECT g.location_id AS gid, g.geom AS ggeom, s.location_id AS sid, s.name,
         {_hav('g.geom.lng', 'g.geom.lat', 's.geom.lng', 's.geom.lat')} AS dist,
         row_number() OVER (PARTITION BY g.location_id, g.geom
                            ORDER BY {_hav('g.geom.lng', 'g.geom.lat', 's.geom.lng', 's.geom.lat')}, s.location_id, s.name) AS rn
  FROM g JOIN s ON g.geom IS NOT NULL
)
SELECT g.location_id AS garage_location_id, p.sid AS station_location_id, p.name AS station_name, p.dist AS distance_meters
FROM g LEFT JOIN p ON g.location_id = p.gid AND g.geom = p.ggeom AND p.rn = 1
"""

MATCH_PLACES_TO_GARAGES_SQL = f"""
WITH d AS ({BUILD_DIM_LOCATION_SQL}), pl AS ({STAGE_PLACES_SQL}),
places AS (SELECT location_id, geom FROM pl WHERE location_type = 'parking_parkbee'),
g AS (SELECT DISTINCT location_id, geom FROM d WHERE platform = 'parkbee' AND geom IS NOT NULL),
p AS (
  SELECT places.location_id AS pid, g.location_id AS gid,
         {_hav('places.geom.lng', 'places.geom.lat', 'g.geom.lng', 'g.geom.lat')} AS dist,
         row_number() OVER (PARTITION BY places.location_id
                            ORDER BY {_hav('places.geom.lng', 'places.geom.lat', 'g.geom.lng', 'g.geom.lat')}, g.location_id) AS rn
  FROM places JOIN g ON places.geom IS NOT NULL
)
SELECT places.location_id AS place_location_id, p.gid AS garage_location_id, p.dist AS distance_meters,
       coalesce(p.dist <= 100, false) AS matched
FROM places LEFT JOIN p ON places.location_id = p.pid AND p.rn = 1
"""

GARAGE_CATCHMENT_DEMAND_SQL = f"""
SELECT parkbee_location_id, count(*)::BIGINT AS places, sum(demand_score) AS total_demand,
       count(*) FILTER (WHERE demand_category IN ('High', 'High - Recommended'))::BIGINT AS high_demand_places,
       median(distance_meters) AS median_distance_m
FROM ({MART_NEAREST_GARAGE_SQL}) WHERE parkbee_location_id IS NOT NULL GROUP BY parkbee_location_id
"""
