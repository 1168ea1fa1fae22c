"""Street tariffs that apply during a whole parking window.

A rate lists periods such as ``900-1900`` with days such as ``ma-za``. It applies to a
window if its periods together leave no gap in it. Clock and weekday are at UTC+01:00.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import geo, labels
from kerbside.operators.spatial import zone_matches
from kerbside.plans.model_set import tariff_rows, zone_geometries

# Monday to Sunday as the tariffs abbreviate them.
DAYS = ["ma", "di", "wo", "do", "vr", "za", "zo"]
PERIOD = r"^([0-9]{1,2})([0-9]{2})-([0-9]{1,2})([0-9]{2})$"
DAY_RANGE = f"^({'|'.join(DAYS)})(?:-({'|'.join(DAYS)}))?$"

MINUTE = 60_000_000
DAY = 1440 * MINUTE
OFFSET = 60 * MINUTE


def _clock(period: Column, group: int) -> Column:
    """Minutes after midnight; NULL for a time that no clock shows."""
    hours, minutes = (F.regexp_extract(period, PERIOD, group + i).cast("int") for i in range(2))
    total = hours * 60 + minutes
    return F.when((minutes < 60) & (total <= 1440), total)


def weekly_spans(periods: Column) -> Column:
    """The times of a week when a rate holds, as (day, start, end) in order; Monday is
    day 0, start and end are minutes. Unreadable periods hold never."""
    plain = lambda text: F.lower(F.regexp_replace(text, r"\s+", ""))

    def spans(entry: Column) -> Column:
        period, days = plain(entry["key"]), plain(entry["value"])
        day = lambda group: F.array_position(F.array(*map(F.lit, DAYS)), F.regexp_extract(days, DAY_RANGE, group)).cast("int") - 1
        first, last = day(1), F.when(day(2) >= 0, day(2)).otherwise(day(1))
        held = F.transform(
            F.sequence(F.lit(0), F.pmod(last - first, F.lit(7))),
            lambda i: F.struct(F.pmod(first + i, F.lit(7)).alias("day"), _clock(period, 1).alias("start"), _clock(period, 3).alias("end")),
        )
        return F.when(period.rlike(PERIOD) & days.rlike(DAY_RANGE), F.filter(held, lambda s: s["start"] < s["end"]))

    found = F.filter(F.transform(periods, spans), lambda s: s.isNotNull())
    return F.array_sort(F.flatten(F.coalesce(found, F.array())))


def holds_throughout(spans: Column, start: Column, end: Column) -> Column:
    """Whether the spans leave no gap between two instants: every day of the window is
    walked from span to span."""
    begin, stop = F.unix_micros(start) + OFFSET, F.unix_micros(end) + OFFSET

    def covered(day: Column) -> Column:
        # 1970 began on a Thursday.
        today = F.filter(spans, lambda s: s["day"] == F.pmod(day + 3, F.lit(7)))
        reached = F.aggregate(
            today,
            F.greatest(begin - day * DAY, F.lit(0).cast("bigint")),
            lambda at, s: F.when(s["start"] * F.lit(MINUTE).cast("bigint") <= at, F.greatest(at, s["end"] * F.lit(MINUTE).cast("bigint"))).otherwise(at),
        )
        return reached >= F.least(stop - day * DAY, F.lit(DAY))

    return F.forall(F.sequence(F.floor(begin / DAY), F.floor((stop - 1) / DAY)), covered)


def garage_price_vs_tariff_window(stg_garages: DataFrame, raw_tariffs: DataFrame) -> DataFrame:
    """Each priced snapshot with the street rates that apply during all of its parking
    window; one row without a zone if there is none."""
    point = geo.geo_point(F.col("longitude"), F.col("latitude"))
    rows = stg_garages.where("hourly_price is not null and parking_from_cet < parking_to_cet").select(
        "location_id", "scrape_datetime_cet", "parking_from_cet", "parking_to_cet", "hourly_price",
        point["lng"].alias("_px"), point["lat"].alias("_py"),
    )
    rates = tariff_rows(zone_geometries(raw_tariffs)).select("zone_id", "hourly_rate", "geom", weekly_spans(F.col("_periods")).alias("spans"))
    points = rows.select(F.col("_px").alias("_x"), F.col("_py").alias("_y")).distinct()
    near = zone_matches(points, rates.where(F.size("spans") > 0), ("_x", "_y"), "geom", ["zone_id", "hourly_rate", "spans"])
    applies = (rows["_px"] == near["_x"]) & (rows["_py"] == near["_y"]) & holds_throughout(
        near["spans"], rows["parking_from_cet"], rows["parking_to_cet"])
    gap = F.col("hourly_price") - F.col("hourly_rate")
    return rows.join(near, applies, "left").select(
        *rows.columns[:5], "zone_id", F.col("hourly_rate").alias("public_hourly_price"),
        gap.alias("price_gap"), labels.price_position(gap).alias("price_position"),
    )
