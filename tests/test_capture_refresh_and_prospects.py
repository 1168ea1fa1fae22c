"""Jobs on saved capture files, prospects and tariffs by parking window, against small
worked examples and plain-Python readings."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.functions import geo
from kerbside.plans import capture, model_set
from kerbside.plans.tariff_windows import holds_throughout, weekly_spans
from kerbside.sources import schemas
from tests.reference import normalised


def test_capture_files_are_read_whole(spark, tmp_path):
    # A made-up capture: the same garage in two entries, an entry without a body, keys in any order.
    def entry(price, date="Sun, 02 Nov 2025 01:00:00 GMT"):
        garage = {"id": "g1", "name": "Garage", "photos": [], "pricingAndAvailability": {"pricing": {"cost": price, "currency": "EUR"}}}
        window = {"endDateTime": "2025-11-02T12:00:00Z", "startDateTime": "2025-11-02T10:00:00Z"}
        return {
            "response": {"status": 200, "headers": [{"name": "Date", "value": date}], "content": {"text": json.dumps({"data": {"searchGarages": [garage]}})}},
            "request": {"method": "POST", "postData": {"text": json.dumps({"variables": {"pricing": window}})}},
        }

    folder = tmp_path / "captures"
    for name, indent in (("one", None), ("two", 2)):
        (folder / f"capture_file={name}").mkdir(parents=True)
        log = {"version": "1.2", "entries": [{"request": {"method": "GET"}}, entry(5.0), entry(9.0)]}
        (folder / f"capture_file={name}" / "session.har").write_text(json.dumps({"log": log}, indent=indent))
    got = jobs.extract_capture_files(spark, str(folder), str(tmp_path / "out")).collect()
    assert sorted((r.capture_file, r.id, r.hourly_price, r.parking_duration_hours) for r in got) == [("one", "g1", 2.5, 2.0), ("two", "g1", 2.5, 2.0)]
    assert len(list((tmp_path / "out").iterdir())) == 1
    (tmp_path / "single.har").write_text(json.dumps({"log": {"entries": [entry(4.0)]}}))
    single = jobs.extract_capture_files(spark, str(tmp_path / "single.har"), str(tmp_path / "out")).collect()
    assert [r.capture_file.rsplit("/", 1)[1] for r in single] == ["single.har"]


def test_refresh_adds_captures_once(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    raw = jobs.RawTables(spark, source)
    captured = capture.as_raw_garages(capture.extract_garage_captures(raw.har_entries))
    garages = model_set.stage_garages(raw.garages.unionByName(captured))
    places = model_set.stage_places(raw.places)
    want = model_set.mart_price_comparison(
        model_set.dim_location(garages, places), model_set.fact_location(garages, places), model_set.stage_tariffs(raw.tariffs))
    want = normalised(want.collect())
    for _ in range(2):
        assert normalised(jobs.refresh_from_captures(spark, source).collect()) == want
        assert spark.table("raw.raw_garages").count() == raw.garages.count() + captured.count()


def test_prospects_equal_brute_force(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    b = jobs.Build(spark, source)
    got = {r.location_id: r for r in jobs.site_prospects(spark, source).collect()}
    sites = spark.table("datamart.mart_nearest_garage").where("on_parkbee = 'No'").select("location_id", "google_lng", "google_lat")
    offices = b.dim_location().where("location_type = 'office'").select(F.col("location_id").alias("o"), "geom")
    near = (F.col("o") != F.col("location_id")) & (geo.haversine_m(F.col("google_lng"), F.col("google_lat"), F.col("geom.lng"), F.col("geom.lat")) <= 500)
    counts = {r.location_id: r.n for r in sites.join(offices, near, "left").groupBy("location_id").agg(F.count("o").alias("n")).collect()}
    inside = geo.geometry_contains(F.col("geom"), F.col("google_lng"), F.col("google_lat"))
    rates = sites.join(b.stage_tariffs().select("geom", "hourly_rate"), inside, "left").groupBy("location_id").agg(F.min("hourly_rate"), F.max("hourly_rate"))
    assert set(got) == set(counts)
    assert {k: r.offices_500m for k, r in got.items()} == counts and sum(counts.values()) > 0
    assert {k: (r.min_street_rate, r.max_street_rate) for k, r in got.items()} == {r[0]: (r[1], r[2]) for r in rates.collect()}


# Made-up periods of one rate each.
RATES = {
    "office": [("900-1900", "ma-za")],
    "joined": [("0900-1200", "ma-zo"), ("1130 - 2400", "MA-ZO"), ("000-900", "ma-zo")],
    "gap": [("0000-1200", "ma-zo"), ("1201-2400", "ma-zo")],
    "wraps": [("0-2400", "ma"), ("0000-2400", "vr-ma")],
    "unreadable": [("900", "ma"), (None, "ma"), ("900-1900", "xx"), ("1900-900", "ma-zo"), ("960-1900", "ma-zo"), ("900-2500", "ma-zo"), ("900-1900", None)],
    "none": [],
}
HELD = {
    "office": lambda day, m: day < 6 and 540 <= m < 1140,
    "joined": lambda day, m: True,
    "gap": lambda day, m: m != 720,
    "wraps": lambda day, m: day in (4, 5, 6, 0),
    "unreadable": lambda day, m: False,
    "none": lambda day, m: False,
}


def test_rates_hold_minute_by_minute(spark):
    monday = datetime(2025, 12, 1, tzinfo=timezone.utc)
    windows = [(monday + timedelta(minutes=s), monday + timedelta(minutes=s + n))
               for s in (0, 479, 480, 660, 661, 1079, 1380, 4 * 1440, 6 * 1440 + 600) for n in (1, 60, 600, 1500, 11000)]
    entries = "array<struct<key:string,value:string>>"
    rates = spark.createDataFrame(list(RATES.items()), f"rate string, periods {entries}").select("rate", weekly_spans(F.col("periods")).alias("spans"))
    asked = spark.createDataFrame(windows, "start timestamp, end timestamp")
    rows = rates.crossJoin(asked).select(
        "rate", F.unix_seconds("start").alias("s"), F.unix_seconds("end").alias("e"), holds_throughout(F.col("spans"), F.col("start"), F.col("end")).alias("held"))
    seen = set()
    for r in rows.collect():
        # Monday 1 December in minutes, an hour ahead of UTC.
        start, end = ((t - int(monday.timestamp())) // 60 + 60 for t in (r.s, r.e))
        want = all(HELD[r.rate](m // 1440 % 7, m % 1440) for m in range(start, end))
        assert r.held == want, (r.rate, start, end)
        seen.add((r.rate, want))
    assert ("office", True) in seen and ("wraps", True) in seen and ("gap", False) in seen


def test_price_against_applying_rates_only(spark):
    ring = {"type": "Polygon", "coordinates": [[[4.9, 52.3], [4.95, 52.3], [4.95, 52.35], [4.9, 52.35], [4.9, 52.3]]]}
    rate = lambda text, period: {"__invalid_keys__": [{"key": text, "value": {"__invalid_keys__": [{"key": period, "value": "ma-zo"}]}}]}
    # Made-up zone: dear by day, cheap in the evening.
    zones = spark.createDataFrame([("Z", json.dumps(ring), None, [rate("5,00", "900-1900"), rate("2,00", "1900-2400")])], schemas.RAW_TARIFFS_DDL)
    rows = spark.createDataFrame(
        [("day", 4.92, 52.32, "2025-12-01 09:00:00", "2025-12-01 11:00:00", 3.0), ("evening", 4.92, 52.32, "2025-12-01 19:00:00", "2025-12-01 20:00:00", 3.0),
         ("both", 4.92, 52.32, "2025-12-01 17:00:00", "2025-12-01 19:00:00", 3.0), ("outside", 5.5, 52.32, "2025-12-01 09:00:00", "2025-12-01 10:00:00", 3.0),
         ("no window", 4.92, 52.32, "2025-12-01 09:00:00", "2025-12-01 09:00:00", 3.0), ("nowhere", None, None, "2025-12-01 09:00:00", "2025-12-01 10:00:00", 3.0)],
        "location_id string, longitude double, latitude double, a string, b string, hourly_price double",
    ).select("*", F.to_timestamp("a").alias("parking_from_cet"), F.to_timestamp("b").alias("parking_to_cet"), F.to_timestamp("a").alias("scrape_datetime_cet"))
    from kerbside.plans.tariff_windows import garage_price_vs_tariff_window

    got = {r.location_id: (r.zone_id, r.public_hourly_price, r.price_gap) for r in garage_price_vs_tariff_window(rows, zones).collect()}
    nothing = (None, None, None)
    assert got == {"day": ("Z", 5.0, -2.0), "evening": ("Z", 2.0, 1.0), "both": nothing, "outside": nothing, "nowhere": nothing}
