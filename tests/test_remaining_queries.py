"""Remaining queries checked against brute force, plain Python or the jobs they
are built from."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.functions import geo
from kerbside.operators.latest import latest_rows
from kerbside.plans import capture, script_set
from kerbside.sources.readers import read_har_entries
from tests.reference import normalised


def _object_in(text):
    """The JSON object a body holds; None for any other text."""
    try:
        body = json.loads(text or "")
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def test_price_comparison_v1_equals_brute_force(spark, data_dir):
    b = jobs.Build(spark, f"{data_dir}/sf0.01")
    got = script_set.mart_price_comparison_v1(b.dim_garages(), b.fact_garages(), b.fact_tariffs())
    rows = latest_rows(b.fact_garages(), "location_id", "scrape_datetime_cet").join(
        b.dim_garages().select("location_id", "geom"), "location_id"
    )
    rows = rows.where((F.col("utilization_rate") > 0) & (F.col("utilization_rate") < 1) & (F.col("hourly_price") <= 20))
    t = b.fact_tariffs().select("zone_id", F.col("geom").alias("zgeom"))
    brute = rows.join(t, geo.geometry_contains(F.col("zgeom"), F.col("geom.lng"), F.col("geom.lat")), "left")
    assert normalised(got.select("location_id", "zone_id").collect()) == normalised(brute.select("location_id", "zone_id").collect())


def test_parking_window_audit_pairs_every_row(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    raw = jobs.RawTables(spark, source).garages
    first_id = raw.where(F.length("id") > 0).select(F.min("id")).first()[0]
    n = raw.where(F.col("id") == first_id).count()
    got = jobs.parking_window_audit(spark, source)
    assert got.count() == n * n
    busiest = raw.where(F.col("id").isNotNull()).groupBy("id").count().orderBy(F.desc("count"), "id").first()
    assert jobs.parking_window_audit(spark, source, busiest["id"]).count() == busiest["count"] ** 2
    assert jobs.parking_window_audit(spark, source, garage_id="no such id").count() == 0


def test_capture_audit_matches_python(spark, data_dir):
    entries = read_har_entries(spark, f"{data_dir}/sf0.01/har_entries.parquet")
    per_file = {}
    for e in entries.orderBy("capture_file", "entry_pos").collect():
        c = per_file.setdefault(e.capture_file, Counter())
        c["entries"] += 1
        req = _object_in(e.request.postData.text if e.request and e.request.postData else None)
        resp = _object_in(e.response.content.text if e.response and e.response.content else None)
        if req is None or resp is None:
            continue
        c["usable_entries"] += 1
        data = resp.get("data") if isinstance(resp.get("data"), dict) else {}
        for g in data.get("searchGarages") or []:
            c["listed_garages"] += 1
            gid = (g or {}).get("id")
            if not gid:
                c["empty_ids"] += 1
            elif gid in c:
                c["repeated_ids"] += 1
            else:
                c[gid] = 1
                c["kept_garages"] += 1
    got = {r.capture_file: r for r in capture.capture_entry_audit(entries).collect()}
    assert set(got) == set(per_file)
    for f, c in per_file.items():
        r = got[f]
        assert (r.entries, r.usable_entries, r.listed_garages, r.empty_ids, r.repeated_ids, r.kept_garages) == (
            c["entries"], c["usable_entries"], c["listed_garages"], c["empty_ids"], c["repeated_ids"], c["kept_garages"]
        )
    assert sum(r.kept_garages for r in got.values()) == capture.extract_garage_captures(entries).count()


def test_coverage_and_fact_tariffs_follow_their_inputs(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    mart = jobs.mart_price_comparison(spark, source)
    cov = jobs.price_comparison_coverage(spark, source)
    assert cov.agg(F.sum("locations")).first()[0] == mart.count()
    staged = jobs.stage_tariffs(spark, source)
    fact = jobs.build_fact_tariffs(spark, source)
    assert normalised(fact.select(*staged.columns).collect()) == normalised(staged.collect())


def test_script_and_charging_refreshes_count_their_tables(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    counts = {r.table_name: r.rows for r in jobs.refresh_script_layers(spark, source).collect()}
    assert counts["stage_garages_v1"] == jobs.stage_garages_v1(spark, source).count()
    assert counts["mart_nearest_garage_v1"] == jobs.mart_nearest_garage_v1(spark, source).count()
    assert len(counts) == 11
    star = {r.table_name: (r.layer, r.rows) for r in jobs.refresh_charging_star(spark, source).collect()}
    assert star["mart_charging_summary"] == ("datamart", jobs.mart_charging_summary(spark, source).count())
    assert spark.catalog.tableExists("charging.build_dim_charging")
