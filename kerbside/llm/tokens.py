"""Token-id output, compressed with Re-Pair grammars that allow random access.

Documents are tokenised in ascending doc_id order and collected into shards of about
``SHARD_TOKENS`` ids. In a shard, frequent pairs of neighbouring symbols are replaced by
new symbols (nonterminals) again and again. A shard stores its remaining symbols, the
pair behind each nonterminal and how many ids it expands to, so any document, or any range
of ids in it, is decoded without the rest.

A shard is one row of a Parquet table:

| column | content |
| --- | --- |
| part, number | place of the shard: shards follow one another by part, then number |
| doc_ids | its documents, in order |
| first_symbol | where each document begins among the symbols |
| n_tokens | ids of each document, end id included |
| terminals | symbols below this are token ids, others nonterminals |
| symbols | little-endian unsigned 32-bit integers |
| rules | two symbols for each nonterminal, in the same form |
| lengths | ids that each nonterminal expands to, in the same form |
"""

from __future__ import annotations

import os
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.text import small_batches, utf8
from kerbside.session import scratch_dir

END_ID = 2
SHARD_TOKENS = 1_000_000
#: Rounds of pair replacement, nonterminals made in each, and the fewest uses that pay for one.
ROUNDS, ROUND_RULES, LEAST_USES = 5, 4096, 8
#: Word stems whose ids an encoder remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
_TABLE_BITS = 20


class Encoder:
    """Encodes texts with a tokenizer from its JSON form.

    Many tokenizers drop white space, never join words, fold case and cut a word before its closing
    marks. With such a one, ids of words and word stems are remembered, and only new stems go through the
    tokenizer. Whether a tokenizer does so is tried out first; others get each text in one piece.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer_json = tokenizer_json

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        parts = self._ids(["ab", "c3", ".,!", "\u00e9"])
        self.by_word = self._ids([" AB\n\tc3.,! \u00e9.,!\r"])[0] == b"".join((*parts[:3], parts[3], parts[2]))
        self.words: dict[bytes, bytes] = {}
        self.stems: dict[bytes, bytes] = {}

    def __reduce__(self) -> tuple:
        """Travels without what it remembers."""
        return Encoder, (self.tokenizer_json,)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def _cut(word: bytes) -> tuple[bytes, bytes]:
        """Stem and closing marks of a word; anything unusual is all stem."""
        if b"<|" in word:
            return word, b""
        stem = word.rstrip(b".,!?;:")
        if stem[-1:].isalnum() or stem.decode("utf-8", "replace")[-1:].isalpha():
            return stem.lower(), word[len(stem) :]
        return word, b""

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words."""
        if len(self.stems) > REMEMBERED_WORDS:
            self.stems.clear()
        cuts = [self._cut(w) for w in words]
        new = list({part for cut in cuts for part in cut if part not in self.stems})
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            self.stems.update(zip(part, self._ids([w.decode("utf-8", "replace") for w in part])))
        self.words.update((w, self.stems[a] + self.stems[b]) for w, (a, b) in zip(words, cuts))

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.by_word:
            return self._ids([text.decode("utf-8", "replace")])[0]
        words = text.split()
        if new := set(words).difference(self.words):
            if len(self.words) > REMEMBERED_WORDS // 2:
                self.words.clear()
                new = set(words)
            self._learn(list(new))
        return b"".join(map(self.words.__getitem__, words))


class Grammar(NamedTuple):
    terminals: int
    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    #: Position of each document's first symbol.
    first_symbol: np.ndarray


def compress(ids: np.ndarray, doc_tokens: np.ndarray) -> Grammar:
    """Grammar of the ids of some documents; ``doc_tokens`` tells how many each one has (at least 1)."""
    seq = ids.astype(np.uint32)
    last = np.zeros(len(seq), dtype=bool)
    last[np.cumsum(doc_tokens) - 1] = True
    terminals = int(seq.max(initial=0)) + 1
    rules, lengths = [np.zeros((0, 2), dtype=np.uint32)], [np.zeros(0, dtype=np.uint32)]
    made = 0
    for _ in range(ROUNDS):
        a, b = seq[:-1], seq[1:]
        slot = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77)) >> np.uint32(32 - _TABLE_BITS)
        counts = np.bincount(slot[~last[:-1]], minlength=1 << _TABLE_BITS)
        frequent = np.flatnonzero(counts >= LEAST_USES)
        if len(frequent) > ROUND_RULES:
            frequent = frequent[np.argpartition(counts[frequent], -ROUND_RULES)[-ROUND_RULES:]]
        if not len(frequent):
            break
        # One pair stands for each slot; where others share the slot, they stay as they are.
        rule = np.full(1 << _TABLE_BITS, -1, dtype=np.int32)
        rule[frequent] = np.arange(len(frequent))
        at = np.flatnonzero((rule[slot] >= 0) & ~last[:-1])
        of = rule[slot[at]]
        pair = np.zeros((len(frequent), 2), dtype=np.uint32)
        pair[of] = np.column_stack([a[at], b[at]])
        fits = (pair[of, 0] == a[at]) & (pair[of, 1] == b[at])
        at, of = at[fits], of[fits]
        # Of overlapping occurrences, take every other one from the left.
        run = np.concatenate([[True], np.diff(at) != 1])[: len(at)]
        place = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        at, of = at[place % 2 == 0], of[place % 2 == 0]
        uses = np.bincount(of, minlength=len(frequent))
        worth = uses >= LEAST_USES
        if not worth.any():
            continue
        number = np.cumsum(worth) - 1
        at, of = at[worth[of]], of[worth[of]]
        known = np.concatenate(lengths)
        length = sum(np.where(side < terminals, 1, known[np.maximum(side.astype(np.int64) - terminals, 0)] if made else 1) for side in pair[worth].T)
        seq = seq.copy()
        seq[at] = terminals + made + number[of]
        last[at] = last[at + 1]
        keep = np.ones(len(seq), dtype=bool)
        keep[at + 1] = False
        seq, last = seq[keep], last[keep]
        rules.append(pair[worth])
        lengths.append(length.astype(np.uint32))
        made += int(worth.sum())
    first = np.concatenate([[0], np.flatnonzero(last) + 1])[: len(doc_tokens)]
    return Grammar(terminals, seq, np.concatenate(rules), np.concatenate(lengths), first)


def _unfold(symbols: np.ndarray, terminals: int, rules: np.ndarray) -> np.ndarray:
    """Replace nonterminals by their pairs until only ids are left."""
    while (inner := symbols >= terminals).any():
        at = np.cumsum(1 + inner) - 1 - inner
        out = np.empty(len(symbols) + int(inner.sum()), dtype=np.uint32)
        out[at] = symbols
        pairs = rules[symbols[inner] - terminals]
        out[at[inner]], out[at[inner] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def expand(symbols: np.ndarray, terminals: int, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Token ids behind ``symbols``."""
    used, place = np.unique(symbols, return_inverse=True)
    size = np.where(used < terminals, 1, lengths[np.maximum(used, terminals) - terminals] if len(lengths) else 1) if len(used) else used
    size = size.astype(np.int64)
    begin = np.cumsum(size) - size
    count = size[place]
    return _unfold(used, terminals, rules)[np.repeat(begin[place] - np.cumsum(count) + count, count) + np.arange(count.sum())]


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenise ``docs`` (doc_id, text), append ``end_id`` to each and write the shards to ``path``.

    NULL and empty texts are just the end id. Rows of one doc_id all stay, in order of their text. A text
    longer than a shard has one to itself. Other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        # A worker keeps a broadcast value from task to task, and frees it once it gets other work.
        shared = spark.sparkContext.broadcast(Encoder(file.read()))
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def shard(number: int, doc_ids: list, id_type: pa.DataType, texts: list[bytes]) -> pa.RecordBatch:
        n_tokens = np.array([len(t) // 4 for t in texts], dtype=np.int64)
        g = compress(np.frombuffer(b"".join(texts), dtype="<u4"), n_tokens)
        row = {
            "part": (TaskContext.get().partitionId(), pa.int32()), "number": (number, pa.int32()), "doc_ids": (doc_ids, pa.list_(id_type)),
            "first_symbol": (g.first_symbol, pa.list_(pa.int64())), "n_tokens": (n_tokens, pa.list_(pa.int64())), "terminals": (g.terminals, pa.int32()),
            **{name: (getattr(g, name).astype("<u4").tobytes(), pa.binary()) for name in ("symbols", "rules", "lengths")},
        }
        return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in row.values()], list(row))

    def run(batches):
        encoder = shared.value
        number, size, doc_ids, texts = 0, 0, [], []
        for batch in small_batches(batches, "text"):
            id_type = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text) + end
                if texts and size + len(ids) > 4 * shard_tokens:
                    yield shard(number, doc_ids, id_type, texts)
                    number, size, doc_ids, texts = number + 1, 0, [], []
                size += len(ids)
                doc_ids.append(doc_id)
                texts.append(ids)
        if texts:
            yield shard(number, doc_ids, id_type, texts)

    ordered = docs.select("doc_id", utf8("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(
        run, f"part int, number int, doc_ids array<{kind}>, first_symbol array<bigint>, n_tokens array<bigint>, "
             "terminals int, symbols binary, rules binary, lengths binary").write.parquet(path)


def read_document(shard: dict, place: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive; to the end by default) of the document at ``place`` in a shard row.

    Only symbols that reach into this range are expanded.
    """
    u4 = lambda name: np.frombuffer(shard[name], dtype="<u4")
    terminals, lengths, begins = shard["terminals"], u4("lengths"), [*shard["first_symbol"], None]
    symbols = u4("symbols")[begins[place] : begins[place + 1]]
    size = np.where(symbols < terminals, 1, lengths[np.maximum(symbols.astype(np.int64) - terminals, 0)] if len(lengths) else 1)
    upto = np.cumsum(size)
    last = int(upto[-1]) if last is None else min(last, int(upto[-1]))
    a, b = np.searchsorted(upto, first, "right"), np.searchsorted(upto, last, "left") + 1
    before = int(upto[a - 1]) if a else 0
    return expand(symbols[a:b], terminals, u4("rules").reshape(-1, 2), u4("lengths"))[first - before : max(first, last) - before]


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode all documents under ``path``: doc_id, start (ids before it), n_tokens and ids
    (little-endian unsigned 32-bit integers)."""
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row].as_py() for name in ("terminals", "symbols", "rules", "lengths")}
                u4 = lambda name: np.frombuffer(shard[name], dtype="<u4")
                ids = expand(u4("symbols"), shard["terminals"], u4("rules").reshape(-1, 2), u4("lengths")).astype("<u4").tobytes()
                n_tokens = batch.column("n_tokens")[row].values.to_numpy()
                ends = np.cumsum(n_tokens)
                texts = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), n_tokens.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(ends - n_tokens + batch.column("before")[row].as_py()), pa.array(n_tokens), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    size = F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda n, x: n + x)
    places = shards.select("part", "number", size.alias("size"))
    parts = places.groupBy("part").agg(F.sum("size").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    inside = places.withColumn("upto", F.sum("size").over(Window.partitionBy("part").orderBy("number")))
    before = inside.join(parts, "part").select("part", "number", (F.col("offset") + F.col("upto") - F.col("size")).alias("before"))
    return shards.join(before, ["part", "number"]).drop("part", "number", "first_symbol").mapInArrow(
        run, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")


def tokenised(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the token shards of ``docs`` to a new shared folder and list, from the written
    files, every document's place, length and checksum."""
    path = f"{scratch_dir(docs.sparkSession, 'tokens')}/shards"
    write_token_shards(docs, path, tokenizer_file)
    return read_token_shards(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids."""
    return tokenised(spark.read.parquet(f"{source_dir}/documents.parquet"), default_tokenizer())
