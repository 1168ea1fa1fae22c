"""Distributed tiles, quantiles and previous-row lookups against Spark's own
single-partition windows and plain Python."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbside.operators import latest as latest_operators
from kerbside.operators.latest import latest_row, latest_rows, without_outdated
from kerbside.operators.quantiles import exact_median, exact_quantiles
from kerbside.operators.ranking import exact_ntile
from kerbside.operators.sequence import with_previous


def _scores(spark, n, seed):
    rnd = random.Random(seed)
    rows = [(f"id{i:04d}", None if rnd.random() < 0.2 else float(rnd.randint(0, 30))) for i in range(n)]
    return spark.createDataFrame(rows, "id string, score double")


@pytest.mark.parametrize("n,k", [(0, 3), (1, 3), (2, 3), (7, 5), (100, 3), (1001, 5)])
def test_exact_ntile_equals_window_ntile(spark, n, k):
    df = _scores(spark, n, n)
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.bucket for r in exact_ntile(df, k, order, "bucket").collect()}
    want = {r.id: r.b for r in df.withColumn("b", F.ntile(k).over(Window.orderBy(*order))).collect()}
    assert got == want


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_positions_do_not_depend_on_partitioning(spark, partitions):
    from kerbside.operators.ranking import global_positions

    df = _scores(spark, 500, 42).repartition(7)
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r._pos for r in global_positions(df, order, partitions).collect()}
    want = {r.id: r.p - 1 for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_exact_quantiles_match_python(spark):
    rnd = random.Random(7)
    rows = [(g, float(rnd.randint(0, 50))) for g in ["a", "b", "c"] for _ in range(rnd.randint(1, 40))]
    rows += [("a", None), ("hot", 1.0)] + [("hot", 2.0)] * 500
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"p90": 0.9}, median="med").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        assert got[g]["med"] == pytest.approx(statistics.median(vals))
        pos = max(1, -(-9 * len(vals) // 10))
        assert got[g]["p90"] == vals[pos - 1]
    med = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    assert med["hot"] == 2.0


def test_with_previous_equals_lag(spark):
    rnd = random.Random(11)
    rows = [("hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 9)}", i, float(rnd.randint(0, 3))) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    got = {(r.k, r.t): (r._prev.v if r._prev else None) for r in with_previous(df, ["k"], ["t"], ["v"], partitions=7).collect()}
    want = {
        (r.k, r.t): r.p for r in df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy("t"))).collect()
    }
    assert got == want


def test_latest_rows_keep_ties_and_latest_row_is_total(spark):
    rows = [
        ("a", 1, 5), ("a", 3, 1), ("a", 3, 2), ("a", 3, 2),  # ties at the latest time, repeat included
        ("b", None, 1), ("b", 2, None),
        (None, 9, 9),
    ]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = sorted((r.k, r.t, r.v) for r in latest_rows(df, "k", "t").collect())
    assert got == [("a", 3, 1), ("a", 3, 2), ("a", 3, 2), ("b", 2, None)]
    one = {r.k: (r.t, r.v) for r in latest_row(df, "k", [F.col("t"), F.col("v")]).collect()}
    assert one == {"a": (3, 2), "b": (2, None), None: (9, 9)}


def test_only_the_latest_rows_of_each_task_are_shuffled(spark):
    df = spark.createDataFrame([("a", 3, 1), ("a", 3, 2), ("a", 1, 3)], "k string, t long, v long")
    latest = latest_rows(df, "k", "t")
    before_shuffle = latest._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]
    assert "WindowGroupLimit" in before_shuffle
    assert latest.count() == 2


def test_outdated_rows_are_dropped_before_any_row_is_sorted(spark):
    df = spark.range(1000).select(F.lit("a").alias("k"), F.col("id").alias("t"), F.lit("text").alias("v"))
    assert without_outdated(df, "k", F.col("t")).count() == 1
    for latest in (latest_rows(df, "k", "t"), latest_row(df, "k", [F.col("t")])):
        plan = latest._jdf.queryExecution().optimizedPlan().toString()
        assert "_reached" in plan
        assert [r.t for r in latest.collect()] == [999]


def test_few_outdated_rows_are_left_where_many_keys_share_a_slot(spark, monkeypatch):
    monkeypatch.setattr(latest_operators, "SLOTS", 16)
    # Key k was last seen at time 10 * k + 9, so that every slot has a key that went long ago.
    df = spark.range(1600).select((F.col("id") % 160).alias("k"), ((F.col("id") % 160) * 10 + F.floor(F.col("id") / 160)).alias("t"))
    left = without_outdated(df, "k", F.col("t"))
    assert left.count() < 160 + 1440 * 0.1
    assert latest_rows(df, "k", "t").count() == 160


@pytest.mark.parametrize("slots", [1, 4])
def test_keys_that_share_a_slot_keep_their_latest_rows(spark, monkeypatch, slots):
    monkeypatch.setattr(latest_operators, "SLOTS", slots)
    random_rows = random.Random(5)
    rows = [(random_rows.choice([None, *"abcdefgh"]), random_rows.choice([None, *range(9)]), i) for i in range(200)] + [("never", None, 7), ("never", None, 8)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    newest = {k: max((t for k2, t, _ in rows if k2 == k and t is not None), default=None) for k, _, _ in rows}
    want = sorted(r for r in rows if r[0] is not None and r[1] is not None and r[1] == newest[r[0]])
    assert sorted(tuple(r) for r in latest_rows(df, "k", "t").collect()) == want
    one = {r.k: (r.t, r.v) for r in latest_row(df, "k", [F.col("t")]).collect()}
    assert one == {k: (newest[k], max(v for k2, t, v in rows if k2 == k and t == newest[k])) for k in newest}
