"""SimHash near-duplicates, found with a hierarchical index in Gray order.

Every text gets a 64-bit fingerprint. Two fingerprints within ``distance`` bits agree
on all but ``distance`` of a few blocks of bits, so each goes out once per choice of
agreeing blocks, keyed by the bits in them, and only rows of one key are compared.
Within a key the fingerprints lie in Gray order, where neighbours share most bits. An
upper node of the index holds the bits that all below it share; the differences of two
nodes in these bits are a lower bound for all their pairs, and whole groups are left
out once it exceeds ``distance``.

Equal fingerprints are one row from the start, and a key yields a spanning set of
links instead of all its pairs, so groups of copies of any size stay cheap.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import map_texts, spaced_words, whole_groups
from kerbside.operators.components import connected_components
from kerbside.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Children of one index node.
_FAN = 8
#: Node pairs expanded at a time.
_SLICE = 1 << 14


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included: a bit is set if it is set
    in over half of the shingles' hashes. Fewer words make one shingle; none give 0."""
    tokens = spaced_words(text.lower() if text else None)
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint bigint) of every document."""

    def find(texts):
        return [pa.array(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))]

    return map_texts(docs, find, "fingerprint bigint")


def agreeing_masks(distance: int) -> list[int]:
    """Bit masks of which any two words within ``distance`` bits agree on at least one:
    the choices of 2 out of ``distance`` + 2 blocks."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def gray_rank(bits: Column) -> Column:
    """Position of a 64-bit word in the reflected Gray code (as a signed number)."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


class GrayIndex:
    """Index over rows sorted by (group, Gray rank); nodes never span two groups.

    ``ones`` and ``zeros`` hold the bits that are set, or unset, in all rows below a node.
    """

    def __init__(self, group: np.ndarray, bits: np.ndarray):
        n = len(bits)
        ones, zeros, first = [bits], [~bits], []
        self.rows = [np.arange(n + 1)]
        while True:
            new = np.concatenate([[True], group[1:] != group[:-1]])
            starts = np.flatnonzero(new)
            place = np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group))))
            heads = np.flatnonzero(place % _FAN == 0)
            if len(heads) == len(group):
                break
            first.append(np.append(heads, len(group)))
            ones.append(np.bitwise_and.reduceat(ones[-1], heads))
            zeros.append(np.bitwise_and.reduceat(zeros[-1], heads))
            self.rows.append(self.rows[-1][first[-1]])
            group = group[heads]
        self.ones, self.zeros, self.first = ones, zeros, first
        self.parent = np.arange(n)

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Put linked rows into one tree; ``parent`` always points to the root."""
        parent = self.parent
        while True:
            a, b = parent[a], parent[b]
            open_ = a != b
            if not open_.any():
                return
            a, b = a[open_], b[open_]
            parent[np.maximum(a, b)] = np.minimum(a, b)
            while (up := parent[parent]).tobytes() != parent.tobytes():
                parent[:] = up

    def _joined(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Pairs of nodes whose rows all hang together already."""
        starts = self.rows[level][:-1]
        low, high = np.minimum.reduceat(self.parent, starts), np.maximum.reduceat(self.parent, starts)
        return (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])

    def roots(self, distance: int) -> np.ndarray:
        """For each row the first row of its group that it reaches through links."""
        top = len(self.first)
        if not top:
            return self.parent
        every = np.arange(len(self.ones[top]))
        stack = [(top, every[i : i + _SLICE], every[i : i + _SLICE]) for i in range(0, len(every), _SLICE)]
        while stack:
            level, a, b = stack.pop()
            go = ~self._joined(level, a, b)
            a, b = a[go], b[go]
            if not len(a):
                continue
            first = self.first[level - 1]
            width = first[b + 1] - first[b]
            count = (first[a + 1] - first[a]) * width
            pair = np.repeat(np.arange(len(a)), count)
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            a, b = first[a][pair] + nth // width[pair], first[b][pair] + nth % width[pair]
            ones, zeros = self.ones[level - 1], self.zeros[level - 1]
            keep = (a <= b) if level > 1 else (a < b)
            a, b = a[keep], b[keep]
            near = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b])) <= distance
            a, b = a[near], b[near]
            if level == 1:
                self._join(a, b)
                continue
            order = np.argsort(a == b, kind="stable")  # nodes against themselves come off the stack first
            a, b = a[order], b[order]
            stack += [(level - 1, a[i : i + _SLICE], b[i : i + _SLICE]) for i in range(0, len(a), _SLICE)]
        return self.parent


def fingerprint_links(distinct: DataFrame, distance: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect every two rows of ``distinct`` (id, fingerprint)
    within ``distance`` bits, directly or through other such links."""
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("shared"))
                     for i, m in enumerate(agreeing_masks(distance))))
    dealt = (
        distinct.select("id", "fingerprint", gray_rank(F.col("fingerprint")).alias("rank"), F.explode(keys).alias("k"))
        .select("k.choice", "k.shared", "rank", "id", "fingerprint")
        .repartition("choice", "shared").sortWithinPartitions("choice", "shared", "rank")
    )

    def run(batches):
        for table in whole_groups(batches, ["choice", "shared"]):
            choice, shared = (table.column(c).to_numpy() for c in ("choice", "shared"))
            new = np.concatenate([[True], (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])])
            group = np.cumsum(new)
            several = np.flatnonzero(np.bincount(group)[group] > 1)
            if not len(several):
                continue
            bits = table.column("fingerprint").to_numpy()[several].view(np.uint64)
            root = GrayIndex(group[several], bits).roots(distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            ids = table.column("id")
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(several[x])).combine_chunks() for x in (linked, root[linked])], ["src", "dst"])

    kind = distinct.schema["id"].dataType.simpleString()
    return dealt.mapInArrow(run, f"src {kind}, dst {kind}")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_BITS) -> DataFrame:
    """Group the documents whose fingerprints chain together at ``distance`` bits or less.

    Returns (doc_id, fingerprint as 16 hex digits, component_id: the least doc_id of
    the group). Texts without words, NULL ones too, have fingerprint 0 and link like any
    other. Repeated rows share their group; an empty table gives an empty result. Other
    columns are not read. NULL doc_ids get a group only through other documents.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = connected_components(fingerprint_links(distinct, distance))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        F.col("fingerprint"), F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by 3-word shingles and 3 bits."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
