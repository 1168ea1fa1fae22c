"""Rows that come very late, sources that share a warehouse, and other session time zones."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.functions import labels, times
from kerbside.sources import schemas
from kerbside.streaming import streams


def test_rows_months_late_are_counted(spark, tmp_path):
    snapshots = lambda month: spark.createDataFrame([("g", datetime(2025, month, 1, 12, 5))], "id string, scrape_datetime timestamp")
    folder = str(tmp_path / "in")
    empty = spark.createDataFrame([], schemas.RAW_GARAGES_DDL)
    for month in (12, 7, 12):  # the second file is five months behind the first
        empty.unionByName(snapshots(month), allowMissingColumns=True).write.mode("append").parquet(folder)
        streams.start_hourly_utilization(spark, folder, str(tmp_path / "home"))
    got = {r.window_start.month: r.snapshots for r in streams.read_hourly_utilization(spark, str(tmp_path / "home")).collect()}
    assert got == {12: 2, 7: 1}


def test_merges_of_two_sources_stay_apart(spark, data_dir, tmp_path):
    places = spark.read.parquet(f"{data_dir}/sf0.001/place_fetches.parquet")
    for name in ("one", "two"):
        places.where(F.col("place_id").isNotNull() & (F.abs(F.hash("place_id")) % 2 == int(name == "two"))).write.parquet(str(tmp_path / name / "place_fetches.parquet"))
    for name in ("one", "two"):
        want = spark.read.parquet(str(tmp_path / name / "place_fetches.parquet")).select("place_id").distinct().count()
        assert jobs.upsert_place_dimension(spark, str(tmp_path / name)).count() == want > 0


def test_days_and_hours_are_utc_in_any_session(spark):
    rows = spark.createDataFrame([(1_762_127_999,), (1_762_128_000,), (-1,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [tuple(r) for r in rows.select(times.utc_date(F.col("t")), times.utc_hour(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(date(2025, 11, 2), 23), (date(2025, 11, 3), 0), (date(1969, 12, 31), 23)]
