"""Marts on one kind of location never read the raw table of the other kind."""

from __future__ import annotations

from kerbside import jobs
from kerbside.plans import model_set


def _read(df):
    return {path.rsplit("/", 1)[-1].removesuffix(".parquet") for path in df.inputFiles()}


def test_marts_read_only_their_inputs(spark, data_dir):
    b = jobs.Build(spark, f"{data_dir}/sf0.001")
    assert _read(model_set.mart_price_comparison(b.garage_dim(), b.garage_facts(), b.fact_tariffs())) == {"garage_snapshots", "tariff_zones"}
    assert _read(model_set.mart_price_trend(b.garage_dim(), b.garage_facts())) == {"garage_snapshots"}
    facts = b.place_facts()
    assert _read(facts) == {"place_fetches"}
