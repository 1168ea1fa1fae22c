"""Distinct garages of any period from hourly sketches, against exact counts."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.plans import reach
from kerbside.session import prepare_session
from kerbside.sources.readers import RawTables
from kerbside.sources.sinks import LayerStore
from tests.conftest import source_for


def exact(raw) -> dict:
    """Rows and distinct ids of every period, from all snapshots in memory."""
    rows = raw.where("id is not null and scrape_datetime is not null").select(
        "id", "address.country", F.date_format("scrape_datetime", "yyyy-MM-dd HH").alias("hour"), F.to_date("scrape_datetime").alias("day"))
    found: dict = {}
    for r in rows.collect():
        monday = r.day - timedelta(days=r.day.weekday())
        for grain, start in (("hour", r.hour), ("day", f"{r.day} 00"), ("week", f"{monday} 00"), ("all", None)):
            for key in ((grain, start, False, r.country), (grain, start, True, None)):
                found.setdefault(key, []).append(r.id)
    return {key: (len(ids), len(set(ids))) for key, ids in found.items()}


def rolled(df) -> dict:
    rows = df.withColumn("start", F.date_format("period_start", "yyyy-MM-dd HH")).collect()
    found = {(r.grain, r.start, r.all_countries, r.country): (r.snapshots, r.approx_garages) for r in rows}
    assert len(found) == len(rows)
    return found


def assert_close(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for key, (snapshots, garages) in want.items():
        assert got[key] == (snapshots, pytest.approx(garages, rel=0.05)), key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_periods_are_close_to_exact_counts(spark, data_dir, scale):
    source = source_for(data_dir, scale)
    want = exact(RawTables(spark, source).garages)
    assert_close(rolled(jobs.garage_reach_rollup(spark, source)), want)
    assert_close(rolled(jobs.garage_reach_rollup(spark, source)), want)  # a load that is stored again counts once


def test_loads_add_up_and_touch_only_their_days(spark):
    prepare_session(spark)
    store, name = LayerStore(spark), "reach_of_made_up_loads"
    make = lambda first, last, day: spark.range(first, last).selectExpr(
        "if(id = 0, '', cast(id as string)) as id", "named_struct('country', if(id % 3 = 0, null, 'NL')) as address",
        f"timestamp'{day} 10:30:00' + make_interval(0, 0, 0, 0, cast(id % 2 as int)) as scrape_datetime")
    first, second = make(0, 60_000, "2024-03-03"), make(30_000, 90_000, "2024-03-04")
    reach.add_load(store, name, first, "a")
    table = reach.PartedTable(store, "audit", name, reach.day_part("hour"))
    before = table.folders()
    summaries = reach.add_load(store, name, second, "b")
    assert {day: folder for day, folder in table.folders().items() if day != "2024-03-04"} == before
    assert_close(rolled(reach.reach_rollup(summaries)), exact(first.unionByName(second)))
    again = reach.add_load(store, name, first, "c")  # the same rows as another load: more snapshots, no more garages
    total = rolled(reach.reach_rollup(again))["all", None, True, None]
    assert total == (180_000, pytest.approx(90_000, rel=0.05))
    assert reach.reach_rollup(reach.add_load(store, "reach_of_nothing", first.limit(0), "a")).where("snapshots > 0").count() == 0
