"""The additive model on known functions, and held-out accuracy on the corpus."""

from __future__ import annotations

import numpy as np

from kerbside.llm import quality


def ranking(score, y):
    """Share of (1, 0) pairs that the score puts in the right order."""
    good, bad = score[y == 1], score[y == 0]
    return np.mean((good[:, None] > bad) + 0.5 * (good[:, None] == bad))


def test_learns_curves_and_interactions():
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 1, (6000, 5))
    curve, crossed = (np.abs(x[:, 0]) > 0.5).astype(float), (x[:, 1] * x[:, 2] > 0).astype(float)
    for y in (curve, crossed):
        model = quality.fit(x[:4000], y[:4000])
        assert ranking(model.score(x[4000:]), y[4000:]) > 0.95


def test_odd_texts_and_missing_labels(spark):
    texts = [None, "", " \n ", "x", "\n\nA b!\n" * 30_000, "a b c.", "a b c."]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int, features string")
    for rows in ([], [(3, None, "z"), (99, 1, "z")]):
        assert {r.score for r in quality.score_quality(docs, labels(rows)).collect()} == {0.5}
    score = {r.doc_id: r.score for r in quality.score_quality(docs, labels([(i, i % 2, "z") for i in range(7)] * 2)).collect()}
    assert len(score) == 7 and all(0 <= s <= 1 for s in score.values())
    assert score[0] == score[1] == score[2] and score[5] == score[6]
    assert quality.score_quality(docs.limit(0), labels([])).count() == 0


def test_held_out_accuracy(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    labels = dict(spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality").collect())
    rows = quality.document_quality(spark, source).collect()
    assert len(rows) == spark.read.parquet(f"{source}/documents.parquet").count()
    judged = [(r.score, r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    score, predicted, y = map(np.array, zip(*judged))
    print(ranking(score, y), np.mean(predicted == y))
    assert ranking(score, y) > 0.97 and np.mean(predicted == y) > 0.97
