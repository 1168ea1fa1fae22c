"""Importance resampling against a document-by-document calculation."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from kerbside.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text: str | None) -> list[int]:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(docs: list[tuple], target: list[str | None]) -> dict[int, tuple]:
    """doc_id: (n_features, weight, score, rank) for rows with unique ids."""
    s, t = Counter(b for _, text in docs for b in buckets(text)), Counter(b for text in target for b in buckets(text))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = [math.floor(1000 * math.log((t[i] + 1) * all_s / ((s[i] + 1) * all_t))) for i in range(10_000)]
    rows = {}
    for doc_id, text in docs:
        found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        ticket = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((ticket + 0.5) / 2**32)))
    able = sorted((i for i in rows if rows[i][0] >= 39), key=lambda i: (-rows[i][2], i))
    rank = {i: place + 1 for place, i in enumerate(able[: 25 * len(able) // 100])}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


def found(drawn) -> dict[int, tuple]:
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in drawn.collect()}


def test_words_and_pairs_stay_inside_their_text():
    texts = ["One, two", None, "", "...", "three", "Éa ÉA 4x", "five " * 3]
    got, place = resampling.features([t.encode() if t is not None else None for t in texts])
    for i, text in enumerate(texts):
        assert sorted(got[place == i].tolist()) == sorted(buckets(text))
    assert [len(a) for a in resampling.features([])] == [0, 0]


def test_ranks_match_a_plain_calculation(spark):
    words = "north south East west up down left right über 12 a-b c_d".split()
    rng = np.random.default_rng(5)
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 60)))) for i in range(400)] + [(900, None), (901, ""), (902, "up " * 300_000), (-3, "south, " * 20)]
    target = [("north up",), (None,), ("über north north",)]
    got = found(resampling.draw_like(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(target, "text string")))
    assert got == plain(docs, [t for t, in target])


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(1, text, 5)] * 4 + [(None, text, 5)] * 4, "doc_id long, text string, rank int")
    none = docs.where("false")
    rows = resampling.draw_like(docs, none.select("text")).collect()
    assert len(rows) == 8 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert len({(r.doc_id, r.score) for r in rows}) == 2
    assert resampling.draw_like(none, docs).count() == 0


def test_whole_table(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    docs = [tuple(r) for r in read("documents").select("doc_id", "text").collect()]
    want = plain(docs, [r.text for r in read("benchmark").collect()])
    assert found(resampling.benchmark_like_documents(spark, f"{data_dir}/sf0.001")) == want
