"""Merges are order-free and idempotent; refreshes resume; checks catch planted
faults; clusters, approximations and the forecast meet their bounds."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.operators.quality import Check, run_suite
from kerbside.plans import approx, clusters, forecast, history, model_set
from kerbside.sources.sinks import LayerStore
from tests.reference import normalised


def _fresh(spark, tmp_path):
    return lambda: LayerStore(spark, str(tmp_path / "store"))


def test_fact_merge_order_free_and_idempotent(spark, data_dir, tmp_path):
    rows = history.fact_batch(jobs.Build(spark, f"{data_dir}/sf0.001").stage_garages_v1())
    parts = [rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == i) for i in range(3)]
    store = _fresh(spark, tmp_path / "a")
    for p in parts:
        out_a = history.merge_into_fact(store(), p)
    store_b = _fresh(spark, tmp_path / "b")
    for p in reversed(parts):
        history.merge_into_fact(store_b(), p)
    out_b = history.merge_into_fact(store_b(), parts[0])  # the same batch again
    want = history.reduce_fact(rows)
    assert normalised(out_a.collect()) == normalised(want.collect()) == normalised(out_b.collect())
    keys = out_a.groupBy(*history.FACT_KEY).count().where("count > 1").count()
    assert keys == 0


def test_place_upsert_keeps_newest(spark, tmp_path):
    # Made-up fetches: an older fetch arrives after a newer one.
    rows = [
        ("p1", "new", None, 1.0, 1.0, "parking", 4.0, 10, "u", "2025-12-02 00:00:00"),
        ("p1", "old", None, 1.0, 1.0, "parking", 3.0, 5, "u", "2025-11-01 00:00:00"),
    ]
    ddl = ", ".join(f"{c} {t}" for c, t in zip(history.PLACE_COLUMNS, ["string", "string", "string", "double", "double", "string", "double", "bigint", "string", "string"]))
    df = spark.createDataFrame(rows, ddl).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    store = _fresh(spark, tmp_path)
    history.upsert_place_dimension(store(), df.where(F.col("name") == "new"))
    out = history.upsert_place_dimension(store(), df.where(F.col("name") == "old")).first()
    assert out.name == "new" and str(out.first_fetched_at).startswith("2025-11-01")


def test_history_versions_reopen_returning_tuple(spark):
    rows = [("g", f"2025-11-0{d} 00:00:00", n) for d, n in [(1, "A"), (2, "A"), (3, "B"), (4, "A")]]
    df = spark.createDataFrame(rows, "location_id string, t string, name string").select(
        "location_id", F.to_timestamp("t").alias("scrape_datetime_cet"), "name",
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("country"),
        F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"),
    )
    out = sorted((r.version, r.name, r.is_current) for r in history.history_versions(df).collect())
    assert out == [(1, "A", False), (2, "B", False), (3, "A", True)]


def test_refresh_resumes_with_same_tables(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    first = {r.table_name: r.rows for r in jobs.refresh_model_layers(spark, source, run_id="resume-test").collect()}
    again = {r.table_name: r.rows for r in jobs.refresh_model_layers(spark, source, run_id="resume-test").collect()}
    other = {r.table_name: r.rows for r in jobs.refresh_model_layers(spark, source).collect()}
    assert first == again == other and len(first) == 9


def test_broken_refresh_is_taken_up_again(spark, data_dir, monkeypatch):
    """The run breaks at the fifth table; its restart builds none of the first four anew."""
    source = f"{data_dir}/sf0.001"

    def broken(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as first:
        first.setattr(model_set, "fact_location", broken)
        with pytest.raises(RuntimeError):
            jobs.refresh_model_layers(spark, source)
    with monkeypatch.context() as second:
        for step in ("stage_garages", "stage_places", "stage_tariffs", "dim_location"):
            second.setattr(model_set, step, broken)
        assert jobs.refresh_model_layers(spark, source).count() == 9
        # That run is finished, so the next one starts from the first table.
        with pytest.raises(RuntimeError):
            jobs.refresh_model_layers(spark, source)
    assert jobs.refresh_model_layers(spark, source).count() == 9


def test_checks_catch_planted_faults(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 200.0), (None, 2.0)], "k string, lat double")
    parent = spark.createDataFrame([("b",)], "k string")
    checks = [
        Check("t", "not_null", "k"),
        Check("t", "unique", "k"),
        Check("t", "between", "lat", params={"lo": -90.0, "hi": 90.0}),
        Check("t", "relationship", "k", params={"to": "p", "field": "k"}),
        Check("t", "accepted_values", "k", params={"values": ["b"]}),
        Check("t", "unique_combination", "k", severity="warn", params={"columns": ["k"]}),
    ]
    got = {(r.test, r.column_name): (r.failures, r.status) for r in run_suite(spark, {"t": df, "p": parent}, checks).collect()}
    assert got[("not_null", "k")] == (1, "fail")
    assert got[("unique", "k")] == (1, "fail")
    assert got[("between", "lat")] == (1, "fail")
    assert got[("relationship", "k")] == (2, "fail")
    assert got[("accepted_values", "k")] == (1, "fail")
    assert got[("unique_combination", "k")] == (1, "warn")


def test_each_table_is_read_once_for_all_its_checks(spark, tmp_path):
    """Also a table that is its own parent, and missing parts of a combined key."""
    rows = [(1, None, "x", "y"), (2, 1, "x", None), (2, 9, "x", None), (None, 9, "xy", ""), (3, 2, None, None)]
    spark.createDataFrame(rows, "k long, up long, a string, b string").write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    checks = [
        Check("t", "unique", "k"),
        Check("t", "unique", "a"),
        Check("t", "relationship", "up", params={"to": "t", "field": "k"}),
        Check("t", "unique_combination", "a,b", params={"columns": ["a", "b"]}),
        Check("t", "not_null", "k"),
        Check("t", "pair_less", "up", params={"other": "k"}),
        Check("t", "accepted_values", "a", params={"values": ["x", "xy"]}),
    ]
    result = run_suite(spark, {"t": df}, checks)
    got = {(r.test, r.column_name): r.failures for r in result.collect()}
    assert list(got.values()) and got == {
        ("unique", "k"): 1, ("unique", "a"): 1, ("relationship", "up"): 2, ("unique_combination", "a,b"): 1,
        ("not_null", "k"): 1, ("pair_less", "up"): 3, ("accepted_values", "a"): 0}
    assert result._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_model_tests_count(spark, data_dir):
    out = jobs.run_model_tests(spark, f"{data_dir}/sf0.001").collect()
    assert len(out) == 32 and {r.status for r in out} <= {"pass", "fail", "warn"}


def test_clusters_equal_union_find(spark, data_dir):
    dim = jobs.Build(spark, f"{data_dir}/sf0.01").dim_location()
    got = {r.location_id: (r.cluster_id, r.cluster_size) for r in clusters.garage_proximity_clusters(dim, 400.0).collect()}
    nodes = {r.location_id: (r.lng, r.lat) for r in clusters.garage_nodes(dim).collect()}
    parent = {k: k for k in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    ids = sorted(nodes)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            (x1, y1), (x2, y2) = nodes[a], nodes[b]
            p1, p2 = math.radians(y1), math.radians(y2)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(x2 - x1) / 2) ** 2
            if 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h))) <= 400.0:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in ids:
        groups.setdefault(find(k), []).append(k)
    want = {k: (min(g), len(g)) for g in groups.values() for k in g}
    assert got == want


def test_approximations_within_bounds(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    b = jobs.Build(spark, source)
    exact = {
        (r.country, r.scrape_date): r.n
        for r in b.raw.garages.where(F.col("id").isNotNull())
        .groupBy(F.col("address.country").alias("country"), F.to_date("scrape_datetime").alias("scrape_date"))
        .agg(F.countDistinct("id").alias("n")).collect()
    }
    for r in approx.approx_distinct_garages_by_day(b.raw.garages).collect():
        assert abs(r.approx_locations - exact[(r.country, r.scrape_date)]) <= 0.05 * exact[(r.country, r.scrape_date)]
    prices = {}
    for r in b.stage_garages().where(F.col("hourly_price").isNotNull()).select("city", "hourly_price").collect():
        prices.setdefault(r.city, []).append(r.hourly_price)
    for r in approx.approx_hourly_price_quantiles(b.stage_garages()).collect():
        vals = sorted(prices[r.city])
        n = len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = max(1, math.ceil(q * n))
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)
    places = model_set.parking_places_with_demand(b.dim_location(), b.fact_location())
    order = [F.col("demand_score").desc_nulls_last(), F.col("location_id")]
    from kerbside.operators.ranking import global_positions

    exact_rows = global_positions(model_set.demand_terciles(places), order).collect()
    got = {r.location_id: r.demand_bucket for r in approx.approx_demand_terciles(places).collect()}
    n = len(exact_rows)
    q3, m3 = divmod(n, 3)
    bounds = [q3 + (m3 > 0), 2 * q3 + (m3 > 0) + (m3 > 1)]
    assert set(got) == {r.location_id for r in exact_rows}
    for r in exact_rows:
        if got[r.location_id] != r.demand_bucket:
            assert min(abs(r._pos - b) for b in bounds) <= max(1, 0.01 * n)
            assert abs(got[r.location_id] - r.demand_bucket) == 1


def test_forecast_beats_baseline(spark, data_dir):
    predictions, model, report = forecast.utilization_forecast(jobs.Build(spark, f"{data_dir}/sf0.01").stage_garages())
    r = report.first()
    assert r.test_rows > 0 and r.mae_model <= r.mae_baseline
    assert predictions.where((F.col("predicted_utilization") < 0) | (F.col("predicted_utilization") > 1)).count() == 0
