"""Benchmark search against a plain comparison at every position."""

from __future__ import annotations

import hashlib
import random
import re

from kerbside.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_report(text, items, window=13):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        pattern_words = words_of(item_text)
        n = min(window, len(pattern_words))
        if item is None or not n:
            continue
        windows = {tuple(pattern_words[i : i + n]) for i in range(len(pattern_words) - n + 1)}
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)


def made_up_tables():
    """Texts from few words, so that windows overlap, repeat and nearly match."""
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choices(["a", "b", "Été", "c-3", "D"], k=n))
    items = [(i, text(rng.choice([1, 2, 5, 13, 14, 30]))) for i in range(20)] + [(20, None), (21, ""), (None, "a b"), (22, "..."), (3, "zz")]
    items = [(i, t if t is None or len(t) > 12 else f"q{i} {t}") for i, t in items]
    docs = [None, "", "...", "zz", "x" * 200_000]
    for _ in range(60):
        parts = [text(rng.randrange(30))]
        for _, t in rng.sample(items, 2):
            words = (t or "").split()
            parts += [" ".join(words[rng.randrange(3) :]).upper().replace("ÉTÉ", "Été"), text(rng.randrange(400))]
        docs.append(" ".join(parts))
    return items, docs


def report(spark, items, docs, **options):
    d = spark.createDataFrame([(i, t, "k") for i, t in enumerate(docs)], "doc_id long, text string, items string")
    b = spark.createDataFrame(items, "item_id long, text string")
    return decontaminate.judge(decontaminate.find_benchmark_text(d, b, **options))


def test_hits_match_a_plain_search(spark):
    items, docs = made_up_tables()
    for options in ({}, {"block_bytes": 300}):
        for r in report(spark, items, docs, **options).collect():
            digest = hashlib.sha256(",".join(sorted(r["items"])).encode()).hexdigest()
            assert (r.n_words, r.n_hit, len(r["items"]), digest, r.contaminated) == slow_report(docs[r.doc_id], items), (r.doc_id, options)


def test_repeated_and_missing_ids_keep_their_rows(spark):
    # Made-up texts: two share an id, two rows are equal, two have no id.
    docs = [(1, "a b c"), (1, "x y"), (2, "x y"), (2, "x y"), (None, "a b c x y"), (None, None)]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "x y")], "item_id long, text string")
    found = [
        sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.ranges], sorted(r["items"])) for r in
               decontaminate.find_benchmark_text(d, b, block_bytes=size).collect())
        for size in (1000, 1)
    ]
    assert found[0] == found[1] and len(found[0]) == len(docs)
    assert ("None", 5, [(0, 5)], ["1", "2", "3"]) in found[0]


def test_empty_tables(spark):
    assert report(spark, [(1, "a b")], []).count() == 0
    assert report(spark, [], ["a b"]).first().n_hit == 0


def test_report_on_the_corpus(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    items = spark.read.parquet(f"{source}/benchmark.parquet").select("item_id", "text").collect()
    texts = dict(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect())
    rows = decontaminate.contamination_report(spark, source).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {d: slow_report(t, items) for d, t in texts.items()}
