"""Whole capture files, raw loads, table helpers and report helpers."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.operators.reports import preview, top_k
from kerbside.plans import capture
from kerbside.sources import schemas
from kerbside.sources.readers import read_har_entries, scan_har_files
from kerbside.sources.sinks import LayerStore
from tests.reference import normalised


def test_har_files_round_trip(spark, data_dir, tmp_path):
    """Entries written back into whole HAR files scan to the same extraction."""
    entries = read_har_entries(spark, f"{data_dir}/sf0.001/har_entries.parquet")
    by_file = {}
    for r in entries.orderBy("capture_file", "entry_pos").collect():
        e = r.asDict(recursive=True)
        by_file.setdefault(e["capture_file"], []).append(
            {"startedDateTime": e["started_at"].isoformat() + "Z", "request": e["request"], "response": e["response"]}
        )
    names = {}
    for i, (name, items) in enumerate(sorted(by_file.items())):
        path = tmp_path / f"capture{i}.har"
        path.write_text(json.dumps({"log": {"entries": items}}, indent=1))
        names[f"file:{path}"] = name
    scanned = scan_har_files(spark, str(tmp_path / "*.har"))
    mapping = spark.createDataFrame(list(names.items()), "path string, original string")
    renamed = scanned.join(mapping, scanned["capture_file"] == mapping["path"]).select(
        F.col("original").alias("capture_file"), "entry_pos", "started_at", "request", "response"
    )
    got = capture.extract_garage_captures(renamed)
    want = capture.extract_garage_captures(entries)
    assert normalised(got.collect()) == normalised(want.collect())


def test_raw_loads_replace_and_append(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    n = jobs.RawTables(spark, source).garages.count()
    assert jobs.load_raw_garages(spark, source).count() == n
    assert jobs.load_raw_garages(spark, source, replace=False).count() == 2 * n
    assert jobs.load_raw_garages(spark, source).count() == n
    tariffs = jobs.load_raw_tariffs(spark, source)
    assert tariffs.schema.simpleString() == spark.createDataFrame([], schemas.RAW_TARIFFS_DDL).schema.simpleString()
    comment = [r for r in spark.sql("DESCRIBE TABLE EXTENDED raw.raw_garages").collect() if r.col_name == "Comment"]
    assert comment and "Garage snapshots" in comment[0].data_type


def test_table_create_and_clear(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    store.create_typed("scratch", "t", "a bigint, b string", "A test table")
    store.load(spark.createDataFrame([(1, "x")], "a bigint, b string"), "scratch", "t", replace=False)
    assert store.table("scratch", "t").count() == 1
    store.clear("scratch", "t")
    assert store.table("scratch", "t").count() == 0
    store.clear("scratch", "t", drop=True)
    assert not store.exists("scratch", "t")


def test_top_k_and_preview(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(100)], "a long, b long")
    assert [r.a for r in top_k(df, [F.desc("b"), F.asc("a")], 3).collect()] == [6, 13, 20]
    assert preview(df, 5).count() == 5 and preview(df).count() == 100


def test_geojson_feature_scan(spark, tmp_path):
    # Made-up features with nested geometry and properties objects.
    lines = [
        '{"type":"Feature","geometry":{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]},"properties":{"zone_id":"Z1"}}',
        '{"type":"Feature","geometry":null,"properties":{"zone_id":"Z2"}}',
    ]
    (tmp_path / "f.json").write_text("\n".join(lines))
    from kerbside.sources.readers import scan_geojson_features

    rows = scan_geojson_features(spark, str(tmp_path / "f.json")).collect()
    assert json.loads(rows[0].geometry)["type"] == "Polygon"
    assert json.loads(rows[0].properties)["zone_id"] == "Z1" and rows[1].geometry is None
