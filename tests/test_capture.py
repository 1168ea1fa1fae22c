"""Capture extraction on made-up browser sessions with expected rows worked out by hand."""

from __future__ import annotations

import gzip
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.functions.jsontext import is_json_object
from kerbside.plans import capture
from kerbside.sources import schemas
from kerbside.sources.readers import read_har_entries
from kerbside.sources.sinks import write_ndjson


def _session(spark, entries):
    """Entry table of made-up captures: (file, position, request text, response text, headers)."""
    rows = [(f, pos, None, ("POST", "u", ("application/json", req)), (200, headers, ("application/json", resp))) for f, pos, req, resp, headers in entries]
    return spark.createDataFrame(rows, schemas.HAR_ENTRIES_DDL)


def _window(start, end):
    return json.dumps({"variables": {"pricing": {"startDateTime": start, "endDateTime": end}}})


def _listing(*garages):
    return json.dumps({"data": {"searchGarages": [{"id": i, "pricingAndAvailability": {"pricing": {"cost": cost}}} for i, cost in garages]}})


def test_windows_prices_and_scrape_times(spark):
    noon = [("Content-Type", "x"), ("dAtE", "Mon, 03 Nov 2025 12:00:00 GMT")]
    entries = [
        ("a", 0, _window("2025-11-03T10:00:00+01:00", "2025-11-03T11:30:00Z"), _listing(("offset", 5.0), ("free", 0.0)), noon),
        ("a", 1, _window("2025-11-03T10:00:00Z", "2025-11-03T10:00:00Z"), _listing(("no-length", 5.0)), noon),
        ("a", 2, _window("2025-11-03T12:00:00Z", "2025-11-03T10:00:00Z"), _listing(("backwards", 5.0)), noon),
        ("a", 3, _window("", "2025-11-03T10:00:00Z"), _listing(("one-sided", 5.0)), noon),
        ("a", 4, _window("2025-11-03T10:00:00Z", "soon"), _listing(("unclear-end", 5.0)), noon),
        ("b", 0, _window("2025-11-03T10:00:00Z", "2025-11-03T13:00:00Z"), _listing(("offset", None)), [("date", "yesterday")]),
    ]
    got = {(r.capture_file, r.id): (r.scrape_datetime and r.scrape_datetime.hour, r.parking_from and r.parking_from.hour, r.parking_to and r.parking_to.hour,
                                    r.parking_duration_hours, r.hourly_price) for r in capture.extract_garage_captures(_session(spark, entries)).collect()}
    assert got == {
        ("a", "offset"): (12, 9, 11, 2.5, 2.0), ("a", "free"): (12, 9, 11, 2.5, 0.0), ("a", "no-length"): (12, 10, 10, 0.0, None),
        ("a", "backwards"): (12, 12, 10, -2.0, -2.5), ("a", "one-sided"): (12, None, None, None, None),
        ("a", "unclear-end"): (12, 10, None, None, None), ("b", "offset"): (None, 10, 13, 3.0, None),
    }


def test_only_bodies_that_are_one_json_object_count(spark):
    good, window = _listing(("g", 1.0)), _window("2025-11-03T10:00:00Z", "2025-11-03T11:00:00Z")
    bodies = {
        good: True, f"  {good}\n": True, '{"a": 1, "a": 2}': True, f"{good} {good}": False, f"{good},{good}": False, f"[{good}]": False,
        f"{good}],[{good}": False, '{} {"b": {}}': False, good[:-1]: False, "": False, "null": False, '"text}"': False,
    }
    table = spark.createDataFrame([(t,) for t in bodies], "t string")
    assert {r.t: r.ok for r in table.select("t", is_json_object(F.col("t")).alias("ok")).collect()} == bodies
    assert capture.extract_garage_captures(_session(spark, [("a", 0, window, f"{good} {good}", [])])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_audit_adds_up_to_the_extracted_rows(spark, data_dir, scale):
    entries = read_har_entries(spark, f"{data_dir}/{scale}/har_entries.parquet")
    rows = capture.extract_garage_captures(entries)
    audit = capture.capture_entry_audit(entries).agg(F.sum("kept_garages"), F.sum(F.col("listed_garages") - F.col("empty_ids") - F.col("repeated_ids"))).first()
    assert rows.count() == rows.select("capture_file", "id").distinct().count() == audit[0] == audit[1] > 0


def test_odd_entries(spark):
    # Made-up capture entries: a truncated body, a null garage list, an empty id, a
    # repeated id whose later entry has a smaller position, and a date header in
    # upper case.
    def entry(pos, req, resp, headers):
        return ("f1", pos, None, ("POST", "u", ("application/json", req)), (200, headers, ("application/json", resp)))

    pricing = json.dumps({"variables": {"pricing": {"startDateTime": "2025-11-02T10:00:00Z", "endDateTime": "2025-11-02T13:00:00"}}})
    garage = {"id": "g1", "name": "G", "latitude": 52.0, "longitude": 4.9, "address": None,
              "pricingAndAvailability": {"pricing": {"cost": 10.0, "currency": "EUR"}, "availability": None}}
    rows = [
        entry(3, pricing, json.dumps({"data": {"searchGarages": [dict(garage, name="late")]}}), [("DATE", "Sun, 02 Nov 2025 09:00:00 GMT")]),
        entry(1, pricing, json.dumps({"data": {"searchGarages": [garage, dict(garage, id="")]}}), [("Date", "Sun, 02 Nov 2025 08:00:00 GMT")]),
        entry(2, pricing, '{"data": {"searchGarages": [', []),
        entry(4, pricing, json.dumps({"data": {"searchGarages": None}}), []),
    ]
    df = spark.createDataFrame(rows, schemas.HAR_ENTRIES_DDL)
    out = capture.extract_garage_captures(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r.name == "G" and r.parking_duration_hours == 3.0 and r.hourly_price == 3.33
    assert r.scrape_datetime.hour == 8 and r.address is None
    audit = capture.capture_entry_audit(df).first()
    assert (audit.entries, audit.usable_entries, audit.listed_garages, audit.empty_ids, audit.repeated_ids, audit.kept_garages) == (4, 3, 3, 1, 1, 1)


def test_exported_lines_are_compressed(spark, tmp_path):
    rows = spark.range(2000).select(F.col("id").cast("string").alias("id"), F.lit(None).cast("string").alias("name"))
    target, written = write_ndjson(rows, str(tmp_path))
    files = [f for f in os.listdir(target) if f.startswith("part-")]
    assert written == 2000 and files and all(f.endswith(".json.gz") for f in files)
    lines = [line for f in files for line in gzip.open(f"{target}/{f}", "rt")]
    assert sorted(json.loads(line)["id"] for line in lines) == sorted(map(str, range(2000)))
    assert all(line.endswith('"name":null}\n') for line in lines)


def test_export_round_trip(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    back = jobs.export_garages_ndjson(spark, source, str(tmp_path))
    raw = jobs.RawTables(spark, source).garages
    assert back.count() == raw.count()
    text = spark.read.text(str(tmp_path / "*")).where(F.col("value").contains('"scrape_datetime":')).first()["value"]
    assert re.search(r'"scrape_datetime":("\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+01:00"|null)', text)
    assert '"street":null' in text
