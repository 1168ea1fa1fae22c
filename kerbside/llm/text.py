"""Word splitting and batch helpers shared by the corpus operators.

Texts travel as UTF-8 bytes: both word definitions cut only at ASCII characters, so
bytes give the same words as characters and split several times faster.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEPT = set(range(0x30, 0x3A)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
#: Lower-cases A-Z and blanks every byte that no alphanumeric word holds.
_ALNUM = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _KEPT else 0x20 for b in range(256))


def blank_unused(text: bytes) -> bytes:
    """The text with A-Z lower-cased and a space for every byte that no alphanumeric word holds."""
    return text.translate(_ALNUM)


def alnum_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any non-ASCII characters, A-Z lower-cased."""
    return blank_unused(text).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than the six ASCII blanks (space, tab to carriage return)."""
    return text.split() if text else []


def utf8(name: str) -> Column:
    return F.col(name).cast("binary").alias(name)


def map_texts(docs: DataFrame, find: Callable[[list[bytes | None]], list[pa.Array]], fields: str, carry: Sequence[str] = ("doc_id",),
              max_bytes: int = 8_000_000) -> DataFrame:
    """The columns ``carry`` of ``docs`` and what ``find`` returns for their texts: one array for each of ``fields``."""
    names = [f.split()[0] for f in re.split(r",\s*(?![^<]*>)", fields)]
    rows = docs.select(*carry, utf8("text").alias("_text"))

    def run(batches):
        for batch in small_batches(batches, "_text", max_bytes):
            found = find(batch.column("_text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), *found], [*carry, *names])

    kept = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in carry)
    return rows.mapInArrow(run, kept + fields)


def held_out(key: str) -> Column:
    """True for the third of the rows that no model may learn labels from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def small_batches(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose ``column`` holds about ``max_bytes``; a longer
    single row is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], least_rows: int = 50_000) -> Iterator[pa.Table]:
    """Rows sorted by ``keys``, in tables of about ``least_rows`` that never cut a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) < least_rows:
            continue
        table = pa.Table.from_batches(held)
        last = np.ones(table.num_rows, dtype=bool)
        for key in keys:
            values = table.column(key)
            last &= pc.equal(values, values[-1]).to_numpy()
        first = int(np.argmax(last))
        if first:
            yield table.slice(0, first)
            held = table.slice(first).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)
