"""Benchmark decontamination by Wu-Manber search for many word windows at once.

Every run of ``window`` consecutive words of a benchmark item is a pattern (an item of
fewer words is one pattern). The scan looks at the last two words under the pattern
window: a shift table tells how far to jump when no pattern has that pair near its end,
and where the shift is zero, the pair's bucket lists the patterns to compare in full.
Most words of a clean text are never looked at.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import alnum_words, map_texts, utf8

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in this many is hit.
WORDS_PER_HIT = 20
#: Benchmark text sent to the executors at a time; larger benchmarks take several passes.
#: Compiled patterns take almost a hundred times as much memory.
BLOCK_BYTES = 4_000_000


class WordPatterns:
    """Search for patterns that all have ``length`` words; each belongs to some items."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set]):
        self.length, self.items = length, patterns
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict = {}
        self.bucket: dict = {}
        for pattern in patterns:
            for end in range(self.block, length + 1):
                key = self._key(pattern, end)
                self.shift[key] = min(self.shift.get(key, self.furthest), length - end)
            self.bucket.setdefault(self._key(pattern, length), []).append(pattern)

    def _key(self, words, end: int):
        return (words[end - 2], words[end - 1]) if self.block == 2 else words[end - 1]

    def find(self, words: list[bytes]) -> Iterable[tuple[int, set]]:
        """(start, items) of every occurrence, in order."""
        shift, furthest, length, pairs = self.shift.get, self.furthest, self.length, self.block == 2
        end, n = length, len(words)
        while end <= n:
            key = (words[end - 2], words[end - 1]) if pairs else words[end - 1]
            step = shift(key, furthest)
            if step:
                end += step
                continue
            here = words[end - length : end]
            for pattern in self.bucket[key]:
                if here == list(pattern):
                    yield end - length, self.items[pattern]
            end += 1


def compile_items(items: Iterable[tuple[object, bytes | None]], window: int = WINDOW_WORDS) -> list[WordPatterns]:
    """Pattern sets of benchmark items, one for each pattern length."""
    found: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = alnum_words(text)
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if length else 0):
            found[length][tuple(words[i : i + length])].add(item)
    return [WordPatterns(n, dict(p)) for n, p in sorted(found.items())]


def search(words: list[bytes], patterns: list[WordPatterns]) -> tuple[list[tuple[int, int]], set]:
    """Merged word ranges (start, end) inside any occurrence, and the items found."""
    spots, items = [], set()
    for group in patterns:
        for start, found in group.find(words):
            spots.append((start, start + group.length))
            items |= found
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spots):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged, items


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """Benchmark items as text ids and texts, in blocks of bounded size."""
    block, size = [], 0
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), utf8("text"))
    for item, text in items.toLocalIterator():
        block.append((item, bytes(text)))
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


_RANGES = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))


def _occurrences(docs: DataFrame, items: list[tuple[str, bytes]], window: int, carry: Sequence[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(compile_items(items, window))

    def find(texts):
        n_words, ranges, found = [], [], []
        for text in texts:
            words = alnum_words(text)
            spots, items = search(words, shared.value)
            n_words.append(len(words))
            ranges.append([{"a": a, "b": b} for a, b in spots])
            found.append(sorted(items))
        return [pa.array(n_words, pa.int64()), pa.array(ranges, _RANGES), pa.array(found, pa.list_(pa.string()))]

    return map_texts(docs, find, "n_words bigint, ranges array<struct<a:bigint,b:bigint>>, items array<string>", carry)


def _merge_passes(passes: list[DataFrame], carry: Sequence[str]) -> DataFrame:
    """One row per document from the passes over the blocks of a large benchmark.

    Rows equal in ``carry`` and ``_digest`` have equal results: they are merged once and
    then repeated as often as the documents hold them.
    """
    every = passes[0]
    for more in passes[1:]:
        every = every.unionByName(more)
    joined = every.groupBy(*carry, "_digest").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_set("ranges"))).alias("ranges"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    merged = F.expr("""aggregate(ranges, cast(array() as array<struct<a:bigint,b:bigint>>), (done, r) ->
        case when size(done) > 0 and r.a <= done[size(done) - 1].b
             then concat(slice(done, 1, size(done) - 1), array(named_struct('a', done[size(done) - 1].a, 'b', greatest(r.b, done[size(done) - 1].b))))
             else concat(done, array(r)) end)""")
    copies = F.explode(F.array_repeat(F.lit(True), (F.col("_rows") / len(passes)).cast("int")))
    return joined.withColumn("ranges", merged).select(*carry, "n_words", "ranges", "items", copies.alias("_copy")).drop("_copy")


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
                        carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Where each document repeats benchmark items.

    Returns one row per document: the columns ``carry``, n_words, ranges (merged word ranges inside
    occurrences, end exclusive) and items (ids as text, of items with any occurrence).
    NULL and empty texts have no words and no hits; items without words or id match
    nothing; repeated documents get a row each. Other columns are not read.
    """
    blocks = _item_blocks(benchmark, block_bytes)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return _occurrences(docs, first, window, carry)
    marked = docs.withColumn("_digest", F.sha2(utf8("text"), 256))
    passes = [_occurrences(marked, block, window, [*carry, "_digest"]) for block in chain([first, second], blocks)]
    return _merge_passes(passes, carry)


def judge(found: DataFrame, words_per_hit: int = WORDS_PER_HIT) -> DataFrame:
    """Add hit counts and the verdict: contaminated if at least one word in ``words_per_hit`` is hit."""
    n_hit = F.aggregate("ranges", F.lit(0).cast("bigint"), lambda n, r: n + r["b"] - r["a"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (words_per_hit * F.col("n_hit") >= F.col("n_words")))


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words hit, items found with a digest of their ids, verdict."""
    found = find_benchmark_text(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark")))
    return judge(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
