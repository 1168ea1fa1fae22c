"""Grouping spelling variants: words that differ from a more common word by one letter.

The words form a trie, stored as a distributed edge table. An edge is labelled with all
letters up to the next node where words part or end. Words walk through it level by level:
a state is a word, its position, its node and the edits made so far, and each level joins all
states with the edges of their nodes. States with one edit at the end of both words are neighbours.

One edit leaves the first or the second half of a word as it is. So every word starts at the node of its
first half, and, read backwards in a trie of its own, at that of its second half. No state stands
at the root, where all words would meet, and few edges leave each node.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.text import small_batches, utf8
from kerbside.session import checkpoint_root

MIN_LETTERS, MIN_USES = 6, 5
#: How many times as common a word's standard form has to be.
FORM_RATIO = 5
#: One run of letters in so many loses a letter, as if mistyped.
SLIP_RATE = 199
_LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words that a task counts before it hands them on.
_HELD_WORDS = 500_000


def _slipped(words: list[str], doc: str, slip_rate: int) -> list[str]:
    """``words``, some without one of their letters: where the hash of document and word says so."""
    hashes = np.fromiter(map(crc32, " ".join(words).encode().split(), repeat(crc32(f"{doc}:".encode()))), np.int64, len(words))
    for i in np.flatnonzero(hashes % slip_rate == 0).tolist():
        at = int(hashes[i]) % len(words[i])
        words[i] = words[i][:at] + words[i][at + 1 :]
    return words


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_uses: int = MIN_USES, slip_rate: int = SLIP_RATE) -> DataFrame:
    """(word, n) for the words of ``docs`` (doc_id, text) with enough letters and uses.

    Words are unbroken runs of Latin letters, A-Z lower-cased. A hash of doc_id and run picks one in ``slip_rate``
    runs, which then lacks a letter; 0 picks none. NULL texts have no words; a NULL doc_id is read as an empty text.
    """
    runs = re.compile(f"{_LETTERS}{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        counted = lambda: pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in small_batches(batches, "text"):
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = runs.findall(text.lower().decode("utf-8", "replace")) if text else []  # lower() of bytes changes A-Z only
                counts.update(_slipped(words, doc, slip_rate) if slip_rate else words)
            if len(counts) > _HELD_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    found = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), utf8("text")).mapInArrow(run, "word string, n bigint")
    return found.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_uses)


def _node(upto: Column) -> Column:
    """Name of the trie node behind the first ``upto`` letters."""
    return F.xxhash64("back", F.substring("letters", F.lit(1), upto))


def _both_ways(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards, with the position where its walk starts."""
    half = F.floor(F.length("word") / 2).cast("int")
    ways = F.array(
        F.struct(F.lit(False).alias("back"), F.col("word").alias("letters"), half.alias("start")),
        F.struct(F.lit(True).alias("back"), F.reverse("word").alias("letters"), (F.length("word") - half).alias("start")))
    return words.select("*", F.inline(ways))


def _letter_bit(letter: Column) -> Column:
    """One of 64 bits for a letter. Some letters share one, so a set of bits may promise a letter too many."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(letter) % 64)


def trie_edges(words: DataFrame) -> DataFrame:
    """Edges of the tries of ``words`` (word): node, label, child, the letters that go on from the child (``ahead``, as
    bits), and whether a word ends there.

    Nodes are kept where words part, end or start their walk.
    """
    least = F.lit(words.agg(F.floor(F.min(F.length("word")) / 2)).first()[0]).cast("int")
    places = _both_ways(words).withColumn("at", F.explode(F.sequence(least, F.length("letters")))).select(
        "back", "letters", "at", _node(F.col("at")).alias("node"), (F.col("at") == F.col("start")).alias("starts"),
        F.substring("letters", F.col("at") + 1, F.lit(1)).alias("next"))
    forks = places.groupBy("node").agg(
        F.min(F.ascii("next")).alias("a"), F.max(F.ascii("next")).alias("b"), F.bool_or("starts").alias("starts"),
        F.bit_or(F.when(F.col("next") != "", _letter_bit(F.col("next"))).otherwise(0)).alias("ahead"))
    ends = F.col("a") == 0
    forks = forks.where(F.col("starts") | ends | (F.col("a") != F.col("b"))).select("node", "ahead", ends.alias("ends"))
    stops = places.select("back", "letters", "at", "node").join(forks.hint("rebalance"), "node")
    before = Window.partitionBy("letters", "back").orderBy("at")
    steps = stops.withColumn("from", F.lag("at").over(before)).withColumn("parent", F.lag("node").over(before)).where("parent is not null")
    label = F.substring("letters", F.col("from") + 1, F.col("at") - F.col("from"))
    return steps.select(F.col("parent").alias("node"), label.alias("label"), F.col("node").alias("child"), "ahead", "ends").distinct()


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all words of ``words`` (word, n) that differ by one inserted, deleted or replaced letter."""
    checkpoint_root(words.sparkSession)
    ends = _both_ways(words).select(_node(F.length("letters")).alias("child"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = ends.select(F.col("near").alias("word"), "child").where("false")
    if words.isEmpty():
        return found.join(ends, "child").drop("child")
    edges = trie_edges(words).checkpoint()
    frontier = _both_ways(words).select("word", "letters", F.col("start").alias("at"), _node(F.col("start")).alias("node"), F.lit(0).alias("edits"))
    size, left = F.length("label"), F.length("letters") - F.col("at")

    def taken(more: int) -> Column:
        """Letters of the word that stand against the label, with ``more`` letters than it has."""
        return F.substring("letters", F.col("at") + 1, size + more)

    def edited(more: int) -> Column:
        """The state after an edit within the label. The rest must go on from the child, or end there."""
        at = F.col("at") + size + more
        next_letter = _letter_bit(F.substring("letters", at + 1, F.lit(1)))
        goes_on = F.when(left == size + more, F.col("ends")).otherwise(F.col("ahead").bitwiseAND(next_letter) != 0)
        fits = (left >= size + more) & goes_on & (F.levenshtein(taken(more), "label", 1) == 1)
        return F.when(fits, F.struct(at.alias("at"), F.lit(1).alias("edits")))

    # The edit is where the word and the trie first differ, so a label that fits as it is needs none.
    fits = taken(0) == F.col("label")
    as_is = F.array(F.struct((F.col("at") + size).alias("at"), F.col("edits").alias("edits")))
    moves = F.when(fits, as_is).when(F.col("edits") == 0, F.array(edited(0), edited(1), edited(-1)))
    while True:
        moved = frontier.join(edges, "node").select("word", "letters", "child", "ends", F.inline(moves)).where("at is not null").checkpoint()
        if moved.isEmpty():
            break
        over = F.length("letters") - F.col("at")
        found = found.union(moved.where((over + F.col("edits") == 1) & F.col("ends")).select("word", "child"))
        frontier = moved.where((over > 0) | (F.col("edits") == 0)).select("word", "letters", "at", F.col("child").alias("node"), "edits")
    # Nodes are hashes: a look at the words themselves rules out a collision.
    return found.join(ends, "child").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the end of each word's chain of forms.

    Forms are ever more common, so chains end. Each round doubles the links that are followed.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """The standard form of each word of ``words`` (word, n; words unique).

    Returns word, form, root, n, n_near and form_n. The form is the most common word that differs by one letter
    (of equally common ones the first), if it is at least ``form_ratio`` times as common; else NULL. The root is where
    following forms leads, the word itself without one. n_near counts all words that differ by one letter.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    around = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    near = words.join(around, "word", "left").withColumn("form_n", -F.col("best.less"))
    formed = F.col("form_n") >= form_ratio * F.col("n")
    near = near.select(
        "word", F.when(formed, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(formed, F.col("form_n")).alias("form_n")).checkpoint()
    roots = _last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of the documents with their standard forms."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    checkpoint_root(spark)
    return group_spellings(word_counts(docs).checkpoint())
