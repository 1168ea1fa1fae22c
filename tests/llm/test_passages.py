"""Repeated passages planted in made-up texts, and the corpus against a plain search."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from kerbside.llm import passages


def test_window_minima_match_all_stretches():
    rng = np.random.default_rng(1)
    order = rng.permutation(400)
    first, last = np.array([0, 150, 160]), np.array([150, 158, 400])
    want = {int(a + order[a : a + w].argmin()) for f, l in zip(first, last) for w in (20, 33, 90) for a in range(f, l - w + 1)}
    got = set(passages._window_minima(order, first, last, 20).tolist())
    assert got == {int(a + order[a : a + 20].argmin()) for f, l in zip(first, last) for a in range(f, l - 19)} and want <= got


def test_planted_passages_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(3)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    line = text(14)  # too short to count, and in every document
    rows, planted = [], {}
    for group in range(40):
        passage = text(rng.choice([51, 60, 200]))
        for copy in range(rng.choice([2, 3, 9])):
            before = text(rng.randrange(300))
            body = [w.upper() for w in passage] if copy % 2 else passage
            planted[len(rows)] = (len(before) + 14, len(passage))
            rows.append((len(rows), "  ".join([*line, *before, *body, *text(rng.randrange(300))]) + "\n"))
    clean = range(len(rows), len(rows) + 60)
    rows += [(i, " ".join([*line, *text(400), *text(50)[:10], *line])) for i in clean]
    long = text(3000)
    rows += [(900, " ".join(long)), (901, " ".join(w if i % 60 else "changed" for i, w in enumerate(long)))]
    rows += [(910, None), (911, ""), (912, "same " * 20_000), (913, "same " * 9_000), (None, " ".join(long))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, first_id int")
    found = defaultdict(list)
    for r in passages.repeated_passages(docs).collect():
        found[r.doc_id].append((r.first_word, r.n_words))
        found[r.first_id].append((r.first_id_word, r.n_words))
    assert set(found) == {*planted, 900, 901, 912, 913}
    for i, (start, n) in planted.items():
        assert any(a <= start and start + n <= a + m and m <= n + 12 for a, m in found[i]), i
    assert max(m for _, m in found[901]) >= 2900
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_near_copies_share_a_key():
    """Made-up passages of the least length with their middle word changed: a similarity of 0.81."""
    rng = np.random.default_rng(7)
    n, width = 2000, 171
    texts = rng.integers(1, 1 << 60, (2, n, width)).astype(np.uint64)
    texts[1, :, 60:111] = texts[0, :, 60:111]
    texts[1, :, 85] += np.uint64(1)
    begins = np.arange(n + 1) * width
    (keys, start), (others, _) = (passages.run_keys(t.ravel(), begins) for t in texts)
    assert len(np.unique(start[np.isin(keys, others)] // width)) >= 0.995 * n


def test_passages_with_changed_inserted_and_missing_words():
    """Made-up passages of random words, edited within the similarity, between other words."""
    rng = np.random.default_rng(5)
    words = lambda n: rng.integers(1, 1 << 60, n).astype(np.uint64)
    for n, every in ((52, 26), (60, 30), (100, 50), (500, 50), (500, 70)):
        for edit in ("change", "insert", "delete"):
            passage = words(n)
            spots = np.arange(every, n, every)
            copy = passage.copy()
            if edit == "change":
                copy[spots] = words(len(spots))
            else:
                copy = np.insert(passage, spots, words(len(spots))) if edit == "insert" else np.delete(passage, spots)
            a, b = np.concatenate([words(30), copy, words(80)]), np.concatenate([words(90), passage, words(20)])
            at = np.array([0])
            [(*found, parts)] = passages.common_passages(a, b, at + 30, at + 90)
            assert found == [30, 90, len(copy), n], (n, every, edit)
            assert len(parts) == (1 if edit == "change" else len(spots) + 1)
            assert edit == "change" or all((a[i : i + m] == b[j : j + m]).all() for i, j, m in parts)
    a, b = np.concatenate([words(60), passage[:50], words(60)]), np.concatenate([words(9), passage[:50], words(60)])
    assert passages.common_passages(a, b, np.array([70]), np.array([19])) == []


def test_passages_around_a_common_line(spark):
    """Made-up texts that all hold one line of 48 words; pairs of them share a few words more on both sides."""
    rng = random.Random(11)
    text = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    line, rows = text(48), [(0, " ".join(text(80)))]
    rows.append((1, " ".join([*text(90), *line, *text(90)])))
    for _ in range(60):
        passage = [*text(3), *line, *text(4)]
        rows += [(len(rows) + i, " ".join([*text(90 + i), *passage, *text(90)])) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.first_word, r.n_words, r.first_id, r.first_id_word) for r in passages.repeated_passages(docs).collect())
    assert got == [(i + 1, 91, 55, i, 90) for i in range(2, len(rows), 2)]


def test_corpus_documents_with_common_stretches(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    owners = defaultdict(set)
    texts = {r.doc_id: (r.text or "").encode().lower().split() for r in docs.collect()}
    for i, words in texts.items():
        for a in range(len(words) - 50):
            owners[hash(tuple(words[a : a + 51]))].add(i)
    want = {i for ids in owners.values() if len(ids) > 1 for i in ids}
    rows = passages.document_passages(spark, f"{data_dir}/sf0.01").collect()
    got = {r.doc_id for r in rows} | {r.first_id for r in rows}
    assert len(want) > 50 and len(want - got) <= 0.01 * len(want)
    for r in rows[:300]:
        a, b = (texts[i][s : s + r.n_words] for i, s in ((r.doc_id, r.first_word), (r.first_id, r.first_id_word)))
        assert len(a) == r.n_words == len(b) and np.mean([x == y for x, y in zip(a, b)]) > 0.9


def test_texts_of_one_doc_id_share_passages_with_different_documents(spark):
    rng = random.Random(5)
    a, b = ([f"w{rng.randrange(5000)}" for _ in range(80)] for _ in range(2))
    rows = [(1, " ".join(a)), (2, " ".join(b)), (7, " ".join(["x", *a])), (7, " ".join(["y", "z", *b])), (7, None), (7, "short")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_id, r.first_word, r.n_words) for r in found} == {(7, 1, 1, 80), (7, 2, 2, 80)}


def test_keys_move_once(spark):
    keys = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 10), (3, 11), (3, 12)], "key long, doc_id long")
    shared = passages.shared_keys(keys)
    assert shared._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(key") == 1
    found = {r.doc_id: sorted(zip(r["keys"], r.first_ids, r.many)) for r in shared.collect()}
    assert found == {10: [(1, 10, False), (3, 10, True)], 11: [(1, 10, False), (3, 10, True)], 12: [(3, 10, True)]}
