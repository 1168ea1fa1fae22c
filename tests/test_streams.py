"""Streams fed in several files and two runs (a stop and restart between them)
end in the same state as the batch jobs."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.plans import capture, model_set
from kerbside.sources.readers import read_har_entries, read_raw_garages, read_raw_places
from kerbside.streaming import streams
from tests.reference import normalised


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, shuffled so later positions can come first."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _feed(spark, files, inbox, start, home, upto):
    for path in files[:upto]:
        name = path.rsplit("/", 1)[1]
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                shutil.copy(f"{path}/{f}", f"{inbox}/{name}-{f}")
    start(spark, inbox, home, trigger_once=True, max_files=1)


def _run_in_two_goes(spark, tmp_path, df, start, parts=4):
    files = _split(df, str(tmp_path / "parts"), parts)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    home = str(tmp_path / "home")
    _feed(spark, files, str(inbox), start, home, 2)
    _feed(spark, files, str(inbox), start, home, parts)
    return home


def test_capture_stream_equals_batch(spark, data_dir, tmp_path):
    entries = read_har_entries(spark, f"{data_dir}/sf0.01/har_entries.parquet")
    home = _run_in_two_goes(spark, tmp_path, entries, streams.start_capture_extraction)
    got = streams.read_capture_extraction(spark, home)
    want = capture.extract_garage_captures(entries)
    assert normalised(got.collect()) == normalised(want.collect())


def test_latest_state_stream_equals_batch(spark, data_dir, tmp_path):
    raw = read_raw_garages(spark, f"{data_dir}/sf0.01/garage_snapshots.parquet")
    home = _run_in_two_goes(spark, tmp_path, raw, streams.start_latest_garage_state)
    got = streams.read_latest_garage_state(spark, home)
    stg = model_set.stage_garages(raw).where(F.col("scrape_datetime_cet").isNotNull()).select(*streams.STATE_COLUMNS)
    order = F.struct(streams._state_order().alias("o"), F.struct(*streams.STATE_COLUMNS).alias("row"))
    want = stg.groupBy("location_id").agg(F.max(order).alias("b")).select("b.row.*")
    assert normalised(got.collect()) == normalised(want.collect())


def test_hourly_windows_stream_equals_batch(spark, data_dir, tmp_path):
    raw = read_raw_garages(spark, f"{data_dir}/sf0.01/garage_snapshots.parquet")
    home = _run_in_two_goes(spark, tmp_path, raw, streams.start_hourly_utilization)
    got = streams.read_hourly_utilization(spark, home)
    stg = model_set.stage_garages(raw).where(F.col("location_id").isNotNull() & F.col("scrape_datetime_cet").isNotNull())
    want = stg.groupBy("location_id", F.date_trunc("hour", "scrape_datetime_cet").alias("window_start")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.avg("utilization_rate").alias("avg_utilization"),
        F.min("available_spaces").alias("min_available"),
    )
    got_rows = {(r.location_id, r.window_start): r for r in got.collect()}
    want_rows = {(r.location_id, r.window_start): r for r in want.collect()}
    assert set(got_rows) == set(want_rows)
    for key, w in want_rows.items():
        g = got_rows[key]
        assert (g.snapshots, g.min_available) == (w.snapshots, w.min_available)
        assert (g.avg_utilization is None) == (w.avg_utilization is None)
        if w.avg_utilization is not None:
            assert abs(g.avg_utilization - w.avg_utilization) < 1e-9


def test_place_dedup_stream_equals_distinct(spark, data_dir, tmp_path):
    raw = read_raw_places(spark, f"{data_dir}/sf0.01/place_fetches.parquet")
    # Exact repeats spread over different files on purpose.
    doubled = raw.unionByName(raw.limit(200))
    home = _run_in_two_goes(spark, tmp_path, doubled, streams.start_place_fetch_dedup)
    got = streams.read_place_fetch_dedup(spark, home)
    assert got.count() == raw.distinct().count()
    assert normalised(got.collect()) == normalised(raw.distinct().collect())


def test_streams_deliver_to_their_tables(spark, data_dir, tmp_path):
    """Delivered rows are in the raw and state tables once, also after the jobs run again."""
    source = f"{data_dir}/sf0.001"
    garages, places = jobs.load_raw_garages(spark, source).count(), jobs.load_raw_places(spark, source).count()
    for _ in range(2):
        captured = jobs.stream_capture_extraction(spark, source, f"{tmp_path}/captures").count()
        fetched = jobs.stream_place_fetch_dedup(spark, source, f"{tmp_path}/fetches").count()
        state = jobs.stream_latest_garage_state(spark, source, f"{tmp_path}/state")
        assert captured and spark.table("raw.raw_garages").count() == garages + captured
        assert fetched and spark.table("raw.raw_places").count() == places + fetched
        assert state.count() == state.select("location_id").distinct().count() > 0
    assert jobs.load_raw_places(spark, source).count() == places
