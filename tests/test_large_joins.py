"""Joins never gather all snapshots on the driver."""

from __future__ import annotations

import pytest

from kerbside import jobs
from kerbside.sources import schemas


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def source(spark, tmp_path):
    """Made-up snapshots of two garages, in a source folder."""
    rows = spark.range(40).selectExpr(
        "concat('g', id % 2) AS id", "'NL' AS country", "timestamp'2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, id) AS time")
    rows.selectExpr(
        "id", "named_struct('country', country) AS address", "time AS scrape_datetime", "time AS parking_from",
    ).write.parquet(f"{tmp_path}/garage_snapshots.parquet")
    spark.createDataFrame([], schemas.RAW_PLACES_DDL).write.parquet(f"{tmp_path}/place_fetches.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [jobs.ranked_coverage_report, jobs.reconcile_layers, jobs.price_trend_coverage])
def test_snapshots_are_not_broadcast(spark, source, job):
    report = job(spark, source)
    # The left side of these joins holds every snapshot, the right side the garages.
    assert "BuildLeft" not in _plan(report)
    assert report.count() == 40
