"""Snapshots lost or multiplied between layers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.plans import audits, model_set
from kerbside.sources.readers import RawTables
from kerbside.sources.sinks import LayerStore
from tests.conftest import source_for
from tests.reference import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, scale):
    source = source_for(data_dir, scale)
    assert_same_rows(jobs.layer_row_differences(spark, source), source, audits.LAYER_ROW_DIFFERENCES_SQL)


def test_a_lost_and_a_doubled_snapshot_are_named(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    before = jobs.layer_row_differences(spark, source).collect()
    store, raw = LayerStore(spark), RawTables(spark, source).garages
    fact, trend = store.table("dwh", "build_fact_location"), store.table("datamart", "mart_price_trend")
    known = F.col("hourly_price").isNotNull() & F.col("parking_from_cet").isNotNull()
    once = trend.where(known).groupBy(*audits.SNAPSHOT).count().where("count = 1").orderBy(*audits.SNAPSHOT)
    lost, doubled = (tuple(r)[:3] for r in once.limit(2).collect())
    is_row = lambda row: F.struct(*audits.SNAPSHOT) == F.struct(*map(F.lit, row))
    swapped = trend.where(~is_row(lost)).unionByName(trend.where(is_row(doubled)))
    assert swapped.count() == trend.count()
    for buckets in (1, 7, audits.DIGEST_BUCKETS):
        found = audits.row_differences(raw, fact, swapped, buckets).collect()
        assert {tuple(r) for r in found} == {tuple(r) for r in before} | {(*lost, 1, 1, 0), (*doubled, 1, 1, 2)}

    store.publish(swapped, "datamart", "mart_price_trend")
    assert jobs.layer_row_differences(spark, source, rebuild=False).count() == len(before) + 2
    assert jobs.layer_row_differences(spark, source).count() == len(before)


def test_rows_without_an_id_and_empty_tables(spark, data_dir):
    raw = RawTables(spark, f"{data_dir}/sf0.001").garages.limit(3).withColumn("id", F.lit(None).cast("string"))
    staged = model_set.stage_garages(raw)
    fact = model_set.fact_location(staged, model_set.stage_places(RawTables(spark, f"{data_dir}/sf0.001").places))
    trend = fact.where("false")
    rows = audits.row_differences(raw, fact, trend).collect()
    assert sum(r.raw_rows for r in rows) == 3 and {(r.location_id, r.dwh_rows, r.mart_rows) for r in rows} == {(None, 0, 0)}
    assert audits.row_differences(raw.limit(0), fact, trend).count() == 0
