"""Drawing documents that resemble a target collection, by importance resampling.

A document's features are its words and pairs of neighbouring words, hashed to
``BUCKETS`` buckets. A bucket's gain tells how much more common it is in the target than in
the corpus. Documents are drawn without replacement by their mean gain plus Gumbel noise.

Texts are read a batch at a time: joined with separators, searched for words in one pass,
and cut into documents again by the places where these begin.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import blank_unused, map_texts, small_batches, utf8
from kerbside.operators.ranking import global_positions
from kerbside.session import checkpoint_root

BUCKETS = 10_000
#: Percentage of the eligible documents to draw, and the fewest words that make one eligible.
PERCENT, MIN_WORDS = 25, 20
SEED = 7
#: Added to every bucket's count, so that no gain is infinite.
_PRIOR = 1
_BATCH_BYTES = 2_000_000
_WORD = re.compile(rb"[^ ]+")


def features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair in ``texts``, and the place of the text it stands in."""
    texts = [t or b"" for t in texts]
    joined = blank_unused(b"\n".join(texts))
    words = _WORD.findall(joined)
    inside = np.frombuffer(joined, dtype=np.uint8) != 0x20
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])[: len(inside)])
    ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(ends, begins, "right")
    one = list(map(crc32, words))
    two = map(crc32, words[1:], map(crc32, repeat(b" "), one))
    same = text[1:] == text[:-1]
    as_buckets = lambda codes, n: np.fromiter(codes, dtype=np.int64, count=n) % BUCKETS
    pairs = as_buckets(two, max(len(words) - 1, 0))[same]
    return np.concatenate([as_buckets(one, len(words)), pairs]), np.concatenate([text, text[1:][same]])


def feature_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            counts += np.bincount(features(batch.column("text").to_pylist())[0], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in docs.select(utf8("text")).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to its share in the corpus, in floored thousandths."""
    all_corpus, all_target = (float(int(c.sum()) + _PRIOR * len(c)) for c in (corpus, target))
    ratio = lambda s, t: (t + _PRIOR) * all_corpus / ((s + _PRIOR) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def draw_like(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the rows of ``docs`` (doc_id, text) so that they resemble the texts of ``target``.

    Returns doc_id, n_features, weight, score and rank for each row: rank 1 was drawn first, NULL not at all.
    Rows with fewer than ``min_words`` words are never drawn, nor counted in the percentage. Ties go to the
    smaller doc_id. Runs with the same seed agree.

    NULL and empty texts have no features and weight 0. The noise depends on doc_id alone; a NULL one is
    read as an empty text and comes first in ties. Repeated rows are drawn each on its own. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(feature_counts(docs), feature_counts(target)))

    def weigh(texts: list[bytes | None]) -> list[pa.Array]:
        buckets, text = features(texts)
        n = np.bincount(text, minlength=len(texts))
        total = np.bincount(text, gains.value[buckets], minlength=len(texts)).astype(np.int64)
        return [pa.array(n), pa.array(total // np.maximum(n, 1))]

    ticket = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(ticket, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = map_texts(docs.select("doc_id", "text"), weigh, "n_features bigint, weight bigint", max_bytes=_BATCH_BYTES)
    scored = scored.withColumn("score", F.col("weight") + noise).checkpoint()

    # n words make 2n - 1 features.
    eligible = F.col("n_features") >= 2 * min_words - 1
    placed = global_positions(scored.where(eligible), [F.desc("score"), F.asc("doc_id"), F.asc("n_features")])
    drawn = F.col("_pos") < F.floor(F.col("_n") * percent / 100)
    ranked = placed.withColumn("rank", F.when(drawn, F.col("_pos") + 1)).drop("_pos", "_n")
    return ranked.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("bigint")))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts, and all others without a rank."""
    return draw_like(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
