"""Passages that repeat, or nearly repeat, across documents.

Under a hash function, each stretch of a text is signed by its least shingle hash. A
Cartesian tree over the hashes yields compact windows: each stands for all stretches with the
same least shingle, so a text of n words needs only about 2n / ``LEAST_WORDS`` of them.
The runs of words beginning and ending at the least shingle of each window are its keys. Any
two copies of a passage of ``LEAST_WORDS`` words share at least one such run, and all but about 0.2% of near copies do.

Documents with a common key are compared with the first of them only, so a passage in very many
documents costs one comparison each. A comparison follows the equal five-word shingles on both sides of the
common run, past changed, inserted and missing words, and keeps stretches of ``LEAST_WORDS`` words or more whose
shingles have a similarity of ``SIMILARITY`` or more.

The first document with a key may share no more than a common line around it, while later ones share a whole passage.
So where three or more documents have a key, each stretch of ``LEAST_WORDS`` around it that the first does not explain is
looked up whole, and goes to the first document that has it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.text import small_batches, utf8
from kerbside.session import scratch_dir

LEAST_WORDS, SHINGLE_WORDS, SIMILARITY = 51, 5, 0.8
#: Hash functions, and shingles in a key's run. A similarity of 0.8 leaves each function a chance of 0.2 to miss; a run must fit
#: between the end of a passage and a change in its middle, wherever the least shingle stands.
HASHES, RUN = 4, 8
#: Shingles that may differ between two equal parts of one passage.
GAP = 64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MARGIN = LEAST_WORDS + RUN + SHINGLE_WORDS


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Rolling:
    """Hashes of any stretches of numbers by differences of prefix sums."""

    def __init__(self):
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def __call__(self, values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        if len(self.up) < len(values) + 1:
            n = 2 * len(values) + 1024
            self.up, self.down = _powers(_BASE, n), _powers(_INVERSE, n)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.up[: len(values)], out=sums[1:])
        return _mix((sums[last] - sums[first]) * self.down[first])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_rolling = _Rolling()


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first byte, end byte) of each word, A-Z taken as a-z."""
    data = np.frombuffer(text.translate(_LOWER), dtype=np.uint8)
    solid = np.zeros(len(data) + 2, dtype=np.int8)
    solid[1:-1] = ~_BLANK[data]
    turn = np.diff(solid)
    first, last = np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)
    return _rolling(data.astype(np.uint64) + np.uint64(1), first, last), first, last


def _window_minima(order: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """Positions that are least in some stretch of ``width`` or more inside one of the ranges.

    The nodes of the ranges' Cartesian trees, taken level by level for all of them at once.
    """
    wide = last - first >= width
    first, last = first[wide], last[wide]
    if not len(first):
        return np.zeros(0, dtype=np.int64)
    least = [np.arange(len(order), dtype=np.int32)]  # least[j][i]: where the least of 2^j values from i on stands
    for j in range(int(math.log2((last - first).max()))):
        a, b = least[-1][: -(1 << j)], least[-1][1 << j :]
        least.append(np.where(order[b] < order[a], b, a))
    found = []
    while len(first):
        level = np.log2(last - first).astype(np.int64)
        middle = np.empty(len(first), dtype=np.int64)
        for j in np.unique(level):
            at = np.flatnonzero(level == j)
            a, b = least[j][first[at]], least[j][last[at] - (1 << j)]
            middle[at] = np.where(order[b] < order[a], b, a)
        found.append(middle)
        first, last = np.concatenate([first, middle + 1]), np.concatenate([middle, last])
        wide = last - first >= width
        first, last = first[wide], last[wide]
    return np.concatenate(found)


def run_keys(words: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, first word) of the runs at the least shingles of all compact windows.

    ``docs`` holds where each text's words begin in ``words``, and their end.
    """
    first, last = docs[:-1], docs[1:] - SHINGLE_WORDS + 1
    n = len(words) - SHINGLE_WORDS + 1
    if n < 1:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at = np.arange(n)
    shingles = _rolling(words, at, at + SHINGLE_WORDS)
    place = at - np.repeat(docs[:-1], np.diff(docs))[:n]
    spread = _mix(place.astype(np.uint64)) & np.uint64(0xFFFF)  # equal shingles: any of them, not always the first
    starts = []
    for seed in range(1, HASHES + 1):
        order = (_mix(shingles * np.uint64(2 * seed + 1) + np.uint64(seed)) & np.uint64(0xFFFFFFFFFFFF0000)) | spread
        least = _window_minima(order, first, last, LEAST_WORDS - SHINGLE_WORDS + 1)
        of = np.searchsorted(docs, least, "right") - 1
        starts += [least[least + RUN <= last[of]], (least - RUN + 1)[least - RUN + 1 >= first[of]]]
    start = np.unique(np.concatenate(starts))
    return _rolling(shingles, start, start + RUN).view(np.int64), start


class _Batch:
    """Words of some texts: their hashes, where they stand in the joined texts, and where each text begins."""

    def __init__(self, texts: list[bytes | None]):
        self.joined = b"\n".join(t or b"" for t in texts)
        self.words, self.first, self.last = word_hashes(self.joined)
        self.begins = np.searchsorted(self.first, np.cumsum([0, *(len(t or b"") + 1 for t in texts)]))


def document_keys(docs: DataFrame) -> DataFrame:
    """(key, doc_id): the keys of every document, each once."""
    def run(batches):
        for batch in small_batches(batches, "text", 2_000_000):
            texts = _Batch(batch.column("text").to_pylist())
            key, start = run_keys(texts.words, texts.begins)
            of = np.searchsorted(texts.begins, start, "right") - 1
            order = np.lexsort((key, of))
            key, of = key[order], of[order]
            new = np.concatenate([[True], (np.diff(key) != 0) | (np.diff(of) != 0)])[: len(key)]
            yield pa.RecordBatch.from_arrays([pa.array(key[new]), batch.column("doc_id").take(pa.array(of[new]))], ["key", "doc_id"])

    return docs.select("doc_id", utf8("text")).mapInArrow(run, f"key bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}")


def shared_keys(keys: DataFrame) -> DataFrame:
    """(doc_id, keys, first_ids, many): each document's keys that other documents have too, with the first document that has
    them and whether more than two do. Most keys occur once, so all of them move one time only."""
    same_key = Window.partitionBy("key")
    known = keys.select(
        "key", "doc_id", F.min("doc_id").over(same_key).alias("first_id"), F.max("doc_id").over(same_key).alias("last_id"),
        (F.count("*").over(same_key) > 2).alias("many"))
    return known.where("first_id < last_id").groupBy("doc_id").agg(F.collect_list(F.struct("key", "first_id", "many")).alias("pairs")).select(
        "doc_id", F.col("pairs.key").alias("keys"), F.col("pairs.first_id").alias("first_ids"), F.col("pairs.many").alias("many"))


def _sections(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Cut from each document the part around the keys that it shares with a first document.

    ``shared`` is (doc_id, keys, first_ids, many). Returns doc_id, first_id, first_word, section, and each shared key with its
    place in the section and whether more than two documents have it; rows with doc_id = first_id hold what others are compared with.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "first_id", "first_word", "section", "keys", "places", "many"]

    def run(batches):
        for batch in small_batches(batches, "text", 2_000_000):
            texts = _Batch(batch.column("text").to_pylist())
            key, start = run_keys(texts.words, texts.begins)
            spans = np.searchsorted(start, texts.begins)
            out: list[list] = [[] for _ in names]
            for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                shared_keys = batch.column("keys")[row].values.to_numpy()
                first_ids, group = np.unique(batch.column("first_ids")[row].values.to_numpy(zero_copy_only=False), return_inverse=True)
                order = np.argsort(shared_keys)
                own, place = key[spans[row] : spans[row + 1]], start[spans[row] : spans[row + 1]]
                at = order[np.minimum(np.searchsorted(shared_keys, own, sorter=order), len(order) - 1)]
                known = shared_keys[at] == own
                many = batch.column("many")[row].values.to_numpy(zero_copy_only=False)[at[known]]
                own, place, group = own[known], place[known], group[at[known]]
                for number, first_id in enumerate(first_ids.tolist()):
                    here = group == number
                    spots = place[here]
                    if not len(spots):
                        continue  # another text of this doc_id has them
                    a = max(texts.begins[row], spots[0] - _MARGIN)
                    b = min(texts.begins[row + 1], spots[-1] + RUN + _MARGIN)
                    section = texts.joined[texts.first[a] : texts.last[b - 1]]
                    for column, value in zip(out, (doc_id, first_id, a - texts.begins[row], section, own[here], spots - a, many[here])):
                        column.append(value)
            id_type = batch.column("doc_id").type
            kinds = (id_type, id_type, pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.bool_()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds)], names)

    texts = docs.select("doc_id", utf8("text")).join(shared, "doc_id")
    return texts.mapInArrow(run, f"doc_id {kind}, first_id {kind}, first_word bigint, section binary, keys array<bigint>, "
                                 "places array<bigint>, many array<boolean>")


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many values from the first on are equal."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        unequal = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if unequal.any():
            return at + int(unequal.argmax())
        at, step = at + step, 4 * step
    return n


def _follow(a: np.ndarray, b: np.ndarray, i: int, j: int) -> list[tuple[int, int, int]]:
    """Equal stretches (start in a, start in b, length) from a common value on, each at most ``GAP`` after the last."""
    found = []
    while n := _equal_length(a[i:], b[j:]):
        found.append((i, j, n))
        i, j = i + n, j + n
        x, y = np.nonzero(a[i : i + GAP, None] == b[None, j : j + GAP])
        if not len(x):
            break
        nearest = np.argmin(2 * GAP * np.maximum(x, y) + x + y)
        i, j = i + int(x[nearest]), j + int(y[nearest])
    return found


def _aligned(a: np.ndarray, b: np.ndarray, i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal values in both sequences, rising in both, on either side of a common value."""
    back = _follow(a[::-1], b[::-1], len(a) - 1 - i, len(b) - 1 - j)
    parts = [(len(a) - x - n, len(b) - y - n, n) for x, y, n in reversed(back)]
    if parts:
        parts[-1] = (*parts[-1][:2], parts[-1][2] - 1)  # the common value itself comes with the stretches after it
    parts += _follow(a, b, i, j)
    return tuple(np.concatenate([np.arange(p[side], p[side] + p[2]) for p in parts] or [np.zeros(0, dtype=np.int64)]) for side in (0, 1))


def _similar_stretches(at_a: np.ndarray, at_b: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of the longest stretches of aligned shingles with a similarity of ``SIMILARITY``; overlapping ones are joined."""
    # A stretch is similar enough if its last gain is not more than 1 - SIMILARITY below its first.
    gain = (1 + SIMILARITY) * np.arange(len(at_a)) - SIMILARITY * (at_a + at_b)
    best = np.maximum.accumulate(gain[::-1])[::-1]
    last = np.searchsorted(-best, 1 - SIMILARITY - gain + 1e-6, "right") - 1
    first = np.flatnonzero(np.maximum(at_a[last] - at_a, at_b[last] - at_b) + 3 * SHINGLE_WORDS >= LEAST_WORDS)
    if not len(first):
        return []
    reach = np.maximum.accumulate(last[first])
    cuts = np.flatnonzero(first[1:] > reach[:-1])
    return list(zip(first[[0, *(cuts + 1)]].tolist(), reach[[*cuts, -1]].tolist()))


def _edge(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Words to add to a passage whose outermost words are equal again after a change; the nearest words come first."""
    x, y = np.nonzero(a[:SHINGLE_WORDS, None] == b[None, :SHINGLE_WORDS])
    if not len(x):
        return 0, 0
    at = np.argmax(2 * SHINGLE_WORDS * np.minimum(x, y) - abs(x - y))
    return int(x[at]) + 1, int(y[at]) + 1


def _parts(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, ends: list[int]) -> list[tuple[int, int, int]]:
    """(start in a, start in b, length) of the parts of a passage whose words stand side by side, given its aligned shingles."""
    cuts = np.flatnonzero(np.diff(at_b - at_a)) + 1
    first, last = [0, *cuts], [*(cuts - 1), -1]
    parts = [[int(at_a[f]), int(at_b[f]), int(at_a[l] - at_a[f]) + SHINGLE_WORDS] for f, l in zip(first, last)]
    x, y = parts[0][0] - ends[0], parts[0][1] - ends[1]
    if x == y:
        parts[0] = [ends[0], ends[1], parts[0][2] + x]
    else:
        parts.insert(0, [ends[0], ends[1], _equal_length(a[ends[0] :][:x], b[ends[1] :][:y])])
    start_a, start_b, n = parts[-1]
    x, y = ends[2] - start_a - n, ends[3] - start_b - n
    if x == y:
        parts[-1][2] += x
    else:
        n = _equal_length(a[: ends[2]][::-1][:x], b[: ends[3]][::-1][:y])
        parts.append([ends[2] - n, ends[3] - n, n])
    return [tuple(part) for part in parts]


def common_passages(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> list[tuple[int, int, int, int, list]]:
    """(start in a, start in b, words in a, words in b, parts) of near-equal passages of two texts given as word hashes.

    The texts have common runs at ``at_a`` and ``at_b``. From each run that no passage covers yet, equal shingles are followed to
    both sides over changed, inserted and missing words. A stretch counts if enough of all its shingles are equal and it has
    ``LEAST_WORDS`` in one of the texts. Its parts are (start in a, start in b, length), cut where words are inserted or missing.
    """
    if min(len(a), len(b)) < SHINGLE_WORDS:
        return []
    shingles = [_rolling(t, at := np.arange(len(t) - SHINGLE_WORDS + 1), at + SHINGLE_WORDS) for t in (a, b)]
    covered, partner, found = np.zeros(len(a), dtype=bool), np.full(len(a), -1), []
    _, group, uses = np.unique(at_b - at_a, return_inverse=True, return_counts=True)
    for number in np.argsort(-uses[group], kind="stable"):
        i, j = int(at_a[number]), int(at_b[number])
        if covered[i] or partner[i] == j:
            continue
        in_a, in_b = _aligned(*shingles, i, j)
        partner[in_a] = in_b
        for first, last in _similar_stretches(in_a, in_b):
            ends = [int(in_a[first]), int(in_b[first]), int(in_a[last]) + SHINGLE_WORDS, int(in_b[last]) + SHINGLE_WORDS]
            spare = (1 + SIMILARITY) * (last - first + 1) / SIMILARITY - (ends[2] - ends[0] + ends[3] - ends[1] - 2 * SHINGLE_WORDS + 2) + 1e-6
            x, y = _edge(a[: ends[0]][::-1], b[: ends[1]][::-1])
            if x + y <= spare:
                ends[0], ends[1], spare = ends[0] - x, ends[1] - y, spare - x - y
            x, y = _edge(a[ends[2] :], b[ends[3] :])
            if x + y <= spare:
                ends[2], ends[3] = ends[2] + x, ends[3] + y
            n_a, n_b = ends[2] - ends[0], ends[3] - ends[1]
            if max(n_a, n_b) >= LEAST_WORDS and not covered[ends[0] : ends[2]].all():
                covered[ends[0] : ends[2]] = True
                found.append((ends[0], ends[1], n_a, n_b, _parts(a, b, in_a[first : last + 1], in_b[first : last + 1], ends)))
    return found


def _unexplained(words: np.ndarray, runs: np.ndarray, passages: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first word) of the stretches of ``LEAST_WORDS`` around the runs of a text that lie in none of its passages."""
    n = len(words) - LEAST_WORDS + 1
    if n < 1 or not len(runs):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    turns = np.zeros(n + 1, dtype=np.int64)
    np.add.at(turns, np.clip(runs + RUN + SHINGLE_WORDS - 1 - LEAST_WORDS, 0, n), 1)
    np.add.at(turns, np.minimum(runs + 1, n), -1)
    wanted = np.cumsum(turns[:-1]) > 0
    for start, _, n_words, *_ in passages:
        wanted[start : max(start, start + n_words - LEAST_WORDS + 1)] = False
    start = np.flatnonzero(wanted)
    return _rolling(words, start, start + LEAST_WORDS).view(np.int64), start


def _whole_stretches(found: DataFrame) -> DataFrame:
    """Passages made of the unexplained stretches that an earlier document has too, where no other passage covers them."""
    stretches = found.where("stretch is not null").select("stretch", "doc_id", "first_word")
    firsts = stretches.groupBy("stretch").agg(F.min(F.struct("doc_id", "first_word")).alias("first"), F.max("doc_id").alias("last_id"))
    copies = stretches.join(firsts.where("first.doc_id < last_id"), "stretch").where("doc_id > first.doc_id").select(
        "doc_id", "first_word", F.col("first.doc_id").alias("first_id"), (F.col("first.first_word") - F.col("first_word")).alias("shift"))
    side_by_side = ["doc_id", "first_id", "shift"]
    rank = F.dense_rank().over(Window.partitionBy(*side_by_side).orderBy("first_word"))
    passages = copies.withColumn("part", F.col("first_word") - rank).groupBy(*side_by_side, "part").agg(
        F.min("first_word").alias("first_word"), (F.max("first_word") - F.min("first_word") + LEAST_WORDS).alias("n_words"))
    known = found.where("stretch is null").select(F.col("doc_id").alias("known_id"), "passage_word", "passage_words").distinct()
    covered = (F.col("doc_id") == F.col("known_id")) & (F.col("first_word") >= F.col("passage_word")) & (
        F.col("first_word") + F.col("n_words") <= F.col("passage_word") + F.col("passage_words"))
    return passages.join(known, covered, "left_anti").select(
        "doc_id", "first_word", "n_words", "first_id", (F.col("first_word") + F.col("shift")).alias("first_id_word"),
        F.col("first_word").alias("passage_word"), F.col("n_words").alias("passage_words"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that an earlier document has too.

    Returns doc_id, first_word, n_words, first_id (the earlier document), its first_word there as ``first_id_word``, and
    passage_word and passage_words, the place and length of the whole passage in doc_id. A passage is one row, or one for each
    part if words are inserted or missing between them. Each copy of a passage is paired with the first document that has it,
    not with all other copies. NULL, empty and short texts have no passages; repeated doc_ids are one document;
    other columns are not read.
    """
    path = scratch_dir(docs.sparkSession, "passages")
    spark = docs.sparkSession
    document_keys(docs).where("doc_id is not null").write.parquet(f"{path}/keys")
    shared = shared_keys(spark.read.parquet(f"{path}/keys"))
    _sections(docs, shared).write.parquet(f"{path}/sections")
    used = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/keys")  # written above; the sections hold all that is needed from here on
    used.getFileSystem(spark._jsc.hadoopConfiguration()).delete(used, True)
    sections = spark.read.parquet(f"{path}/sections")
    originals = sections.where("doc_id = first_id").select(
        "first_id", *(F.col(c).alias(f"original_{c}") for c in ("first_word", "section", "keys", "places")))
    pairs = sections.where("doc_id <> first_id").join(originals, "first_id")

    def run(batches):
        for batch in small_batches(batches, "section", 2_000_000):
            out: list[list] = [[] for _ in range(8)]
            value = lambda name, row: batch.column(name)[row].as_py()
            lists = lambda name, row: batch.column(name)[row].values.to_numpy()
            original: tuple = (None,)
            for row in range(batch.num_rows):
                if original[0] != (name := value("first_id", row)):
                    keys, first = np.unique(lists("original_keys", row), return_index=True)
                    original = name, word_hashes(value("original_section", row))[0], keys, lists("original_places", row)[first]
                _, words, keys, places = original
                own = lists("keys", row)
                at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                known = keys[at] == own
                section, spots = word_hashes(value("section", row))[0], lists("places", row)
                passages = common_passages(section, words, spots[known], places[at[known]])
                own_first, original_first = value("first_word", row), value("original_first_word", row)
                for start, _, n_words, _, parts in passages:
                    for a, b, n in parts:
                        for column, number in zip(out, (row, own_first + a, n, row, original_first + b, own_first + start, n_words, None)):
                            column.append(number)
                many = batch.column("many")[row].values.to_numpy(zero_copy_only=False)
                stretch, start = _unexplained(section, spots[many], passages)
                n = len(start)
                for column, values in zip(out, ([row] * n, (own_first + start).tolist(), [LEAST_WORDS] * n, *([None] * n for _ in range(4)), stretch.tolist())):
                    column += values
            ids = [batch.column(c).take(pa.array(out[i], pa.int64())) for i, c in ((0, "doc_id"), (3, "first_id"))]
            numbers = [pa.array(out[i], pa.int64()) for i in (1, 2, 4, 5, 6, 7)]
            yield pa.RecordBatch.from_arrays([ids[0], numbers[0], numbers[1], ids[1], *numbers[2:]],
                                             ["doc_id", "first_word", "n_words", "first_id", "first_id_word", "passage_word", "passage_words", "stretch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    pairs.mapInArrow(run, f"doc_id {kind}, first_word bigint, n_words bigint, first_id {kind}, first_id_word bigint, "
                     "passage_word bigint, passage_words bigint, stretch bigint").write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    return found.where("stretch is null").drop("stretch").unionByName(_whole_stretches(found))


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every passage of a document that an earlier one has too."""
    return repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
