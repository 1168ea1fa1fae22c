"""Quality classifier: a generalised additive model with pairwise interactions.

The score of a text is a sum of looked-up values: one table for each feature, and one for
each of a few pairs of features. The tables grow by boosting: in every round each feature
in turn gets a small tree on what is still unexplained, and the trees of a feature add up
to its table. Scoring is one look-up and addition per table for a whole batch.

Only shape and repetition of a text are features, never its words. The model learns from at most ``TRAINING_ROWS`` labelled rows.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import held_out, map_texts
from kerbside.session import checkpoint_root

TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 48, 8, 10
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.15

FEATURES = (
    "log_words", "word_bytes", "upper_share", "digit_share", "stop_share", "symbol_share", "other_script_share", "distinct_share",
    "top_word_share", "repeat_share", "marked_word_share", "one_char_share", "log_lines", "words_per_line", "distinct_line_share", "ended_line_share",
)
_STOPS = np.frombuffer(b".,;:!?'\"()-", dtype=np.uint8)
_ENDS = tuple(bytes([b]) for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:?'\")")


def features(text: bytes | None) -> list[float]:
    """Values of ``FEATURES`` for a text; all 0 for one without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(FEATURES)
    count = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    blank = int(count[9:14].sum() + count[32])
    solid, upper, lower, digits = len(text) - blank, int(count[65:91].sum()), int(count[97:123].sum()), int(count[48:58].sum())
    stops, other = int(count[_STOPS].sum()), int(count[128:].sum())
    n, uses = len(words), Counter(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    return [
        np.log1p(n), solid / n, upper / max(1, upper + lower), digits / solid, stops / solid,
        (solid - upper - lower - digits - stops - other) / solid, other / solid, len(uses) / n, max(uses.values()) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n, sum(c for w, c in uses.items() if w.endswith(_ENDS)) / n,
        sum(c for w, c in uses.items() if len(w) == 1) / n, np.log1p(len(lines)), n / len(lines), len(set(lines)) / len(lines),
        sum(x.rstrip().endswith((b".", b"!", b"?")) for x in lines) / len(lines),
    ]


class AdditiveModel(NamedTuple):
    """Look-up tables; ``edges`` and ``pair_edges`` cut each feature into bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for column, edges, table in zip(x.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, "right")]
        coarse = [np.searchsorted(e, column, "right") for column, e in zip(x.T, self.pair_edges)]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(g, h):
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Step values over the bins of one feature from a tree of ``depth`` levels."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if depth and len(left_g):
        better = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
        cut = int(better.argmax()) + 1
        if better[cut - 1] > 1e-6:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def _quarters(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Step values over the bins of two features, with the best single cut through each."""
    def parts(t):
        low = t.cumsum(0).cumsum(1)
        up, left, every = low[:-1, -1:], low[-1:, :-1], low[-1, -1]
        inner = low[:-1, :-1]
        return inner, up - inner, left - inner, every - up - left + inner

    pg, ph = parts(g), parts(h)
    best = sum(_gain(a, b) for a, b in zip(pg, ph))
    i, j = np.unravel_index(best.argmax(), best.shape)
    value = [a[i, j] / (b[i, j] + 1.0) for a, b in zip(pg, ph)]
    table = np.empty_like(g)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = value
    return table


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Model of labels ``y`` (0 or 1). With one class or no rows, the score is the same everywhere."""
    rate = (y.sum() + 0.5) / (len(y) + 1.0)
    cut = lambda column, bins: np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.zeros(0)
    edges, pair_edges = ([cut(c, n) for c in x.T] for n in (BINS, PAIR_BINS))
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, [np.zeros(len(e) + 1) for e in edges], pair_edges, [], [])
    if y.min(initial=1) == y.max(initial=0):
        return model
    total = np.full(len(y), model.base)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    bins = [np.searchsorted(e, c, "right") for c, e in zip(x.T, edges)]
    for _ in range(ROUNDS):
        for b, table in zip(bins, model.tables):
            g, h = slopes()
            step = RATE * _tree(np.bincount(b, g, len(table)), np.bincount(b, h, len(table)), 2)
            table += step
            total += step[b]

    coarse = [np.searchsorted(e, c, "right") for c, e in zip(x.T, pair_edges)]
    size = [len(e) + 1 for e in pair_edges]

    def grid(i, j, values):
        return np.bincount(coarse[i] * size[j] + coarse[j], values, size[i] * size[j]).reshape(size[i], size[j])

    g, h = slopes()
    some = [i for i in range(len(size)) if size[i] > 1]
    ranked = sorted(((_gain(grid(i, j, g), grid(i, j, h)).sum(), i, j) for i in some for j in some if i < j), reverse=True)
    for _, i, j in ranked[:PAIRS]:
        model.pairs.append((i, j))
        model.pair_tables.append(np.zeros((size[i], size[j])))
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            g, h = slopes()
            step = RATE * _quarters(grid(i, j, g), grid(i, j, h))
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def text_features(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every document."""
    return map_texts(docs, lambda texts: [pa.array([features(t) for t in texts], pa.list_(pa.float64()))], "features array<double>", max_bytes=2_000_000)


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, score) of every document: how likely ``labels`` (doc_id, quality 0/1) would mark it 1.

    Labels of the held-out third of doc_ids are never read. NULL and empty texts share one score, the model's value for a
    text without words. Without usable labels all scores are 0.5. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    found = text_features(docs).checkpoint()
    marked = labels.where(~held_out("doc_id") & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sample = found.join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows).select("features", "quality").toPandas()
    x = np.array(sample["features"].tolist(), dtype=float).reshape(len(sample), len(FEATURES))
    shared = docs.sparkSession.sparkContext.broadcast(fit(x, sample["quality"].to_numpy(dtype=float)))

    def run(batches):
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(rows))], ["doc_id", "score"])

    return found.mapInArrow(run, f"doc_id {found.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and predicted label of every document, with the held-out mark."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(docs, labels).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
