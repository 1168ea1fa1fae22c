"""Coverage reports and script-set tariffs against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.functions import geo
from kerbside.plans import coverage
from kerbside.sources.readers import read_raw_tariffs


def test_hours_are_ranked_with_empty_ones(spark):
    hour = lambda h: datetime(2025, 11, 3, h, 20)
    rows = [("NL", "a", hour(1)), ("NL", "a", hour(1)), ("NL", "b", hour(1)), ("NL", "a", hour(4)), (None, "c", hour(2)), ("NL", "d", None)]
    got = coverage.ranked_coverage(spark.createDataFrame(rows, "country string, location_id string, parking_from_cet timestamp")).collect()
    assert [(r.country, r.parking_from_hour, r.locations, r.country_locations, r.coverage, r.coverage_rank) for r in got] == [
        (None, 2, 1, 1, 1.0, 1), ("NL", 2, 0, 2, 0.0, 1), ("NL", 3, 0, 2, 0.0, 1), ("NL", 4, 1, 2, 0.5, 3), ("NL", 1, 2, 2, 1.0, 4)]


def test_report_agrees_with_the_trend_coverage(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    rows = jobs.ranked_coverage_report(spark, source).collect()
    want = {(r.country, r.parking_date, r.parking_from_hour): r.locations for r in jobs.price_trend_coverage(spark, source).collect() if r.parking_date}
    assert {(r.country, r.parking_date, r.parking_from_hour): r.locations for r in rows if r.locations} == want
    hours = defaultdict(list)
    for r in rows:
        hours[r.country].append(datetime.combine(r.parking_date, datetime.min.time()) + timedelta(hours=r.parking_from_hour))
    assert all(len(set(h)) == len(h) == (max(h) - min(h)) / timedelta(hours=1) + 1 for h in hours.values())


def test_garages_outside_all_zones(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    zones = [r.g for r in read_raw_tariffs(spark, f"{source}/tariff_zones.parquet").select(geo.parse_geojson_polygons(F.col("location_json")).alias("g")).collect() if r.g]

    def inside(x, y, polygon):
        """Even-odd rule over all rings."""
        crossings = 0
        for ring in polygon:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                crossings += (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
        return crossings % 2 == 1

    dim = jobs.Build(spark, source).dim_location().where("platform = 'parkbee' and geom is not null").select("location_id", "name", "city", "geom").collect()
    want = {(r.location_id, r.name) for r in dim if (r.city or "").strip().lower() == "amsterdam"
            and not any(inside(r.geom.lng, r.geom.lat, p) for z in zones for p in z)}
    got = [(r.location_id, r.name) for r in jobs.zone_coverage_gaps(spark, source).collect()]
    assert set(got) == want


def test_script_set_tariffs_read_whole_texts(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    raw = read_raw_tariffs(spark, f"{source}/tariff_zones.parquet").collect()
    texts = [kv["key"] for z in raw for t in z.tarieven or [] for kv in t["__invalid_keys__"] or []]
    plain = [float(t.strip().replace(",", ".")) for t in texts if t and t.strip().replace(",", "").replace(".", "").isdigit()]
    rows = jobs.stage_tariffs_v1(spark, source).collect()
    assert len(rows) == len(texts) and sorted(r.hourly_rate for r in rows if r.hourly_rate is not None) == sorted(plain)
    assert len(rows) - sum(t is None for t in texts) == jobs.stage_tariffs(spark, source).count()
