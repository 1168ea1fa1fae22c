"""Cheap approximate answers for the full history: distinct counts, quantiles,
demand tiers from approximate cut points, and heavy-hitter garages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import times
from kerbside.operators.ranking import global_positions, tile_of_position

# Relative standard deviation of the HyperLogLog++ sketch used for distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_garages_by_day(raw_garages: DataFrame) -> DataFrame:
    """Rows and an estimate of distinct garages per country and scrape day."""
    rows = raw_garages.where(F.col("id").isNotNull())
    return rows.groupBy(
        F.col("address.country").alias("country"), times.utc_date(F.col("scrape_datetime")).alias("scrape_date")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("approx_locations"),
    )


def approx_hourly_price_quantiles(stg: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile hourly price per city."""
    rows = stg.where(F.col("hourly_price").isNotNull())
    q = F.percentile_approx("hourly_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("city").agg(F.count(F.lit(1)).alias("snapshots"), q.alias("_q"))
    return agg.select(
        "city", "snapshots", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_demand_terciles(places: DataFrame) -> DataFrame:
    """Demand tier (1-3, decreasing score) of each place from approximate cut points.

    The two cut scores come from ``percentile_approx`` over the non-null scores, at
    the tile boundaries counted over all places (NULL scores last).
    A place strictly above or below a cut takes its tier from the comparison; only
    places whose score equals a cut, and places without a score (ordered last),
    are placed exactly, by counting the rows ahead of them and numbering the tied
    rows by location id on all partitions.
    """
    scored = places.select("location_id", "demand_score")
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.count("demand_score").alias("nn")).first()
    n, nn = int(row["n"]), int(row["nn"])
    if n == 0:
        return scored.withColumn("demand_bucket", F.lit(None).cast("bigint")).where(F.lit(False))
    # Tile boundaries over all n places (NULL scores sort last): the first
    # n mod 3 tiles hold one extra place.
    q3, m3 = divmod(n, 3)
    b1 = q3 + (1 if m3 > 0 else 0)
    b2 = b1 + q3 + (1 if m3 > 1 else 0)
    cut_hi = _desc_cut(scored, nn, b1)
    cut_lo = _desc_cut(scored, nn, b2)
    s = F.col("demand_score")
    hi = F.lit(cut_hi).cast("double")
    lo = F.lit(cut_lo).cast("double")
    # A missing cut means the boundary lies among the NULL scores: every score is above it.
    above_hi = (s > hi) | hi.isNull()
    above_lo = (s > lo) | lo.isNull()
    plain = (
        F.when(s.isNull(), F.lit(None))
        .when(above_hi & ~s.eqNullSafe(hi), F.lit(1))
        .when(~above_hi & above_lo & ~s.eqNullSafe(hi) & ~s.eqNullSafe(lo), F.lit(2))
        .when(~above_lo & ~s.eqNullSafe(lo) & ~s.eqNullSafe(hi), F.lit(3))
    )
    decided = scored.withColumn("demand_bucket", plain.cast("bigint"))
    open_rows = decided.where(F.col("demand_bucket").isNull()).drop("demand_bucket")
    ahead = scored.agg(F.count_if(s > hi).alias("above_hi"), F.count_if(s > lo).alias("above_lo")).first()
    base = (
        F.when(s.isNull(), F.lit(nn))
        .when(s.eqNullSafe(hi), F.lit(int(ahead["above_hi"])))
        .otherwise(F.lit(int(ahead["above_lo"])))
    )
    groups = open_rows.withColumn("_grp", F.coalesce(s.cast("string"), F.lit("null")))
    placed = global_positions(groups, [F.col("_grp"), F.col("location_id").asc_nulls_last()])
    # `_pos` numbers rows across all open groups; turn it into a rank within the group.
    first_pos = placed.groupBy("_grp").agg(F.min("_pos").alias("_start"))
    placed = placed.join(first_pos, "_grp").withColumn("_pos", base + F.col("_pos") - F.col("_start"))
    exact = placed.select(
        "location_id", "demand_score", tile_of_position(F.col("_pos"), F.lit(n), 3).alias("demand_bucket")
    )
    return decided.where(F.col("demand_bucket").isNotNull()).unionByName(exact)


def _desc_cut(scored: DataFrame, nn: int, boundary: int):
    """Approximate score at 0-based descending position ``boundary - 1`` among the
    ``nn`` non-null scores, or None when the boundary lies past them."""
    if boundary <= 0 or boundary > nn:
        return None
    # percentile_approx(p) is the least value with at least p of the values at or
    # below it; the wanted value has ascending rank nn - boundary + 1.
    frac = (nn - boundary + 1) / nn
    return scored.agg(F.percentile_approx("demand_score", frac, QUANTILE_ACCURACY)).first()[0]


def heavy_hitter_garages(raw_garages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Garage ids holding at least ``min_share`` of all snapshot rows.

    Counting per id is a map-side combined aggregate, so it is exact and still
    scales: each task ships one count per id it saw, however skewed the ids are.
    """
    counts = raw_garages.groupBy("id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = raw_garages.select(F.count(F.lit(1))).scalar()
    return counts.select("id", "approx_rows", (F.col("approx_rows") / total).alias("share")).where(
        F.col("share") >= min_share
    )


# Reference SQL (DuckDB): exact counts, which the heavy-hitter report also gives.
HEAVY_HITTER_GARAGES_SQL = """
SELECT id, count(*)::BIGINT AS approx_rows, count(*) / (SELECT count(*) FROM garage_snapshots) AS share
FROM garage_snapshots GROUP BY id
HAVING count(*) / (SELECT count(*) FROM garage_snapshots) >= 0.01
"""
