"""Targets against plain resharing, permutations, and what the mix takes of each source."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kerbside.llm import mixing


def slow_targets(sizes):
    """Share by weight again and again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    left, open_, done = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if 2 * sizes[s] < level * weight[s]}
        if not full:
            return done | {s: level * weight[s] for s in open_}
        done |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return done


def made_up_corpus(spark, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(900):
        source = rng.choice(["hot"] * 6 + ["a", "b", "Ä", "z", None])
        text = rng.choice([None, "", " ", "x"]) if i % 9 == 0 else "\t".join(["w"] * rng.randrange(1, 900)) + "\n"
        rows.append((i, text, source, 5, "clash"))
    rows += [(3, "w " * 60_000, "hot", 1, "clash"), (3, "w w", "hot", 1, "clash"), (3, "w w", "hot", 1, "clash"), (None, "w w w", "a", 1, "clash")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, size string")


def test_mix_meets_targets_and_is_repeatable(spark):
    rows, docs = made_up_corpus(spark)
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = slow_targets(sizes)
    options = {"block_words": 64, "shard_slots": 100}
    mixed = mixing.mix_sources(docs, **options).documents
    got = mixed.collect()
    assert len(got) == len(rows)
    taken = {}
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 128, source
    again = mixing.mix_sources(docs.repartition(7), **options).documents
    key = lambda d: sorted(map(str, d.select("doc_id", "size", "taken").collect()))
    assert key(again) == key(mixed)

    texts = mixing.mixed_documents(docs, **options)
    assert texts.columns == docs.columns
    words = texts.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text", F.lit(" \t\n")), r"\s+"))).alias("n")).collect()
    assert {r.source: r.n for r in words} == {s: n for s, n in taken.items() if n}


def test_shards_draw_every_source_at_its_weight(spark):
    targets = spark.createDataFrame([(0, 100_000, 150_000.0), (1, 100_000, 50_000.0), (2, 0, 0.0)], "source_no int, source_size long, target double")
    draws = mixing.draw_blocks(targets, block_words=10, shard_slots=500).collect()
    assert len(draws) == 20_000
    shards = {}
    for d in draws:
        shards.setdefault(d.shard, []).append(d.source_no)
    assert len(shards) == 40
    assert all(0.6 < 1 - sum(s) / len(s) < 0.9 for s in shards.values())
    first = [d.block for d in draws if d.source_no == 0 and d.slot < 10_000]
    assert sorted(first) == list(range(10_000)) and first != sorted(first)
    assert len({d.block for d in draws if d.source_no == 1}) == 5_000


@pytest.mark.parametrize("n", [1, 2, 3, 17, 256])
def test_permutation_is_one_to_one(spark, n):
    rows = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("bigint"), F.lit(9)).alias("p")).collect()
    assert sorted(r.p for r in rows) == list(range(n))


def test_empty_table_and_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert {(r.doc_id, r.target, r.taken) for r in mixing.mix_sources(docs).documents.collect()} == {(1, 0.0, 0), (2, 0.0, 0)}
    assert mixing.mix_sources(docs.limit(0)).documents.count() == 0
    assert mixing.mixed_documents(docs).count() == 0
