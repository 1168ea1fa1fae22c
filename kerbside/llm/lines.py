"""Dropping lines that many documents share, such as menus, notices and footers.

Two Bloom filters say which lines can matter. One holds the lines that occur in a document,
the other those that occur in a second one as well. Each task fills both for its own
documents. Joined, the second filter also gets what two tasks have both seen once. Only
lines that it knows are compared as text: their documents are counted, and the last
document that has a repeated line keeps it.

The filters are made for the number of lines, up to ``MOST_BITS``. In a larger corpus more
lines are compared in vain, and none is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.llm.text import small_batches, utf8
from kerbside.session import scratch_dir

MIN_DOCS, MIN_CHARS = 3, 20
#: Bits for each line, most bits of a filter (64 MB), and bits that travel together.
LINE_BITS, MOST_BITS, SEGMENT_BITS = 8, 1 << 29, 1 << 20
_HASHES = 3
_KEYS = T.ArrayType(T.BinaryType())
#: Lines that a task holds before it hands its filters on.
_HELD_LINES = 2_000_000


def line_key(line: bytes) -> bytes:
    """What makes lines equal: the line without blanks around it, A-Z lower-cased."""
    return line.strip().lower()


def _long_keys(text: bytes | None, min_chars: int) -> list[bytes]:
    """The distinct keys of a text's lines that are long enough to count, in order."""
    keys = dict.fromkeys(line.strip().lower() for line in text.split(b"\n")) if text else ()
    return [k for k in keys if len(k) >= min_chars and (k.isascii() or len(k.decode("utf-8", "replace")) >= min_chars)]


def _hashed(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64)


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The filter places of each hash, a row for each."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    turns = np.arange(_HASHES, dtype=np.uint64)
    return ((hashes[:, None] + step[:, None] * turns) & np.uint64(bits - 1)).astype(np.int64)


def _segments(places: np.ndarray, bits: int) -> list[bytes]:
    """A filter with ``places`` set, as compressed segments."""
    places, size = np.sort(places.ravel()), min(bits, SEGMENT_BITS)
    cuts = np.searchsorted(places, np.arange(0, bits + 1, size))
    out = []
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
        held = np.zeros(size, dtype=bool)
        held[places[a:b] - number * size] = True
        out.append(zlib.compress(np.packbits(held), 1))
    return out


def _unpacked(segment: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(segment), dtype=np.uint8)


def _wider(df: DataFrame, **more: T.DataType) -> T.StructType:
    """The schema of ``df`` with more columns."""
    return T.StructType([*df.schema, *(T.StructField(name, kind) for name, kind in more.items())])


def _line_count() -> Column:
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    return (F.coalesce(breaks, F.lit(0)) + 1).cast("bigint")


def filter_bits(docs: DataFrame) -> int:
    """Size of the filters for the lines of ``docs``: a power of two."""
    lines = docs.agg(F.sum(_line_count())).first()[0] or 1
    return min(MOST_BITS, max(1 << 13, 1 << (LINE_BITS * lines - 1).bit_length()))


def twice_seen(docs: DataFrame, bits: int, min_chars: int = MIN_CHARS) -> np.ndarray:
    """Bloom filter, as packed bits, of the line keys that occur in two or more rows of ``docs``."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def filters() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            once, twice = (_segments(_places(h, bits), bits) for h in (hashes, hashes[counts > 1]))
            return pa.RecordBatch.from_arrays([pa.array(range(len(once)), pa.int32()), pa.array(once), pa.array(twice)], ["segment", "once", "twice"])

        for batch in small_batches(batches, "text"):
            for text in batch.column("text").to_pylist():
                held.append(_hashed(_long_keys(text, min_chars)))
                size += len(held[-1])
            if size > _HELD_LINES:
                yield filters()
                held, size = [], 0
        if size:
            yield filters()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = _unpacked(a), _unpacked(b)
                twice[number] = twice[number] | b | (once[number] & a) if number in once else b
                once[number] = once[number] | a if number in once else a
        if twice:
            packed = [zlib.compress(s, 1) for s in twice.values()]
            yield pa.RecordBatch.from_arrays([pa.array(twice, pa.int32()), pa.array(packed)], ["segment", "twice"])

    filled = docs.select(utf8("text")).mapInArrow(fill, "segment int, once binary, twice binary")
    joined = filled.repartition("segment").mapInArrow(join, "segment int, twice binary")
    found = np.zeros(bits // 8, dtype=np.uint8)
    size = min(bits, SEGMENT_BITS) // 8
    for number, segment in joined.collect():
        found[number * size : (number + 1) * size] = _unpacked(segment)
    return found


def _suspected(docs: DataFrame, bits: int, min_chars: int) -> DataFrame:
    """``docs`` (text as bytes, ...) with ``keys``: the lines that other rows may have too; NULL if there are none."""
    known = docs.sparkSession.sparkContext.broadcast(twice_seen(docs, bits, min_chars))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            keys = [_long_keys(text, min_chars) for text in batch.column("text").to_pylist()]
            places = _places(_hashed(k for row in keys for k in row), bits)
            hit = iter(((known.value[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=1).tolist())
            found = [[k for k in row if next(hit)] or None for row in keys]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.binary()))], [*batch.schema.names, "keys"])

    return docs.mapInArrow(run, _wider(docs, keys=_KEYS))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the lines whose keys are in ``drop`` out of ``text``, and count them."""
    for batch in small_batches(batches, "text"):
        texts, counts = [], []
        for text, drop in zip(batch.column("text").to_pylist(), batch.column("drop").to_pylist()):
            lines, drop = text.split(b"\n"), set(drop or ())
            kept = [line for line in lines if line_key(line) not in drop] if drop else lines
            texts.append(b"\n".join(kept))
            counts.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(texts, pa.binary()), batch.column("n_lines"), pa.array(counts, pa.int64())], ["doc", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (doc_id, text, ...) without repeated lines, with n_lines (before dropping) and n_dropped.

    Lines are equal if only blanks around them and the case of A-Z differ. One of at least ``min_chars``
    characters that stands in at least ``min_docs`` rows stays only in the rows of the greatest doc_id that has
    it. All other lines stay, in order.

    Each row is a document, also where doc_ids or whole rows repeat. A NULL doc_id is less than any other; where
    only such rows have a line, all keep it. NULL texts stay NULL and count as one empty line. Columns of
    ``docs`` that are called n_lines or n_dropped are replaced.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("doc"), utf8("text"), _line_count().alias("n_lines"))
    path = f"{scratch_dir(spark, 'lines')}/rows"
    # Stored, so that row numbers stay as they are and documents without a suspected line never move.
    _suspected(rows, filter_bits(docs), min_chars).withColumn("row", F.monotonically_increasing_id()).withColumn(
        "open", F.col("keys").isNotNull()).write.partitionBy("open").parquet(path)
    stored = spark.read.schema(_wider(rows, keys=_KEYS, row=T.LongType(), open=T.BooleanType())).parquet(path)

    suspects = stored.where("open")
    places = suspects.select("row", F.col("doc.doc_id").alias("doc_id"), F.explode("keys").alias("key"))
    repeated = places.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= min_docs)
    # Without this the counts' partitioning would serve the join, and a very common line could not be split over tasks.
    dropped = places.join(repeated.hint("rebalance"), "key").where(~F.col("doc_id").eqNullSafe(F.col("last")))
    drops = dropped.groupBy("row").agg(F.collect_list("key").alias("drop"))
    cleaned = suspects.select("row", *rows.columns).join(drops, "row", "left").select(*rows.columns, "drop").mapInArrow(
        _without, _wider(rows, n_dropped=T.LongType()))
    untouched = stored.where("not open").select(*rows.columns, F.lit(0).cast("bigint").alias("n_dropped"))

    result = untouched.unionByName(cleaned).withColumn("text", F.col("text").cast("string"))
    kept = (F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped"))
    return result.select(*kept, "n_lines", "n_dropped")


def line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the text that is left."""
    cleaned = drop_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
