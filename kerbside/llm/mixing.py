"""Mixing sources to target weights, in blocks of words.

The texts of a source form one long row of words, cut into blocks of ``BLOCK_WORDS``. A
source gets as many slots in the mix as its target holds blocks. Slots are dealt to
output shards at random, so the sources' counts in a shard are a multinomial draw at the
target weights, while over all shards each source still meets its target. A pseudorandom
permutation of the source's block numbers says which block fills which slot: no block is
used twice before all were used once. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.session import checkpoint_root

WEIGHTS = (5, 2, 1)
#: Size of the mix against all words, and most uses of a word.
SHARE, MOST_USES = 1.5, 2
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
SEED = 20
#: Parts that a source is numbered in, so that no task numbers a whole large source.
_PARTS = 4096
#: Slots made from one row at a time.
_RUN = 10_000
_ROUNDS = 16
_WORD, _BLANK = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]*"



class Mix(NamedTuple):
    """``draws``: shard, slot, source_no, block; a row for each slot of the mix.
    ``documents``: doc_id, copy, source, size, source_size, target, pieces (array of start, end, times)
    and taken; a row for each input row. ``copy`` tells rows of one doc_id apart."""

    draws: DataFrame
    documents: DataFrame


def _text_hash() -> Column:
    return F.xxhash64("text", "source").alias("_text_hash")


def _numbered(rows: DataFrame) -> DataFrame:
    """Replace ``_text_hash`` by ``_copy``, which numbers the rows of one doc_id alike in every run."""
    order = Window.partitionBy("doc_id").orderBy("_text_hash")
    return rows.withColumn("_copy", F.row_number().over(order)).drop("_text_hash")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_uses: float = MOST_USES) -> DataFrame:
    """Per source of ``sizes`` (source, size): source_no in code-point order, NULL last; source_size; target.

    Weights repeat along the sources. The targets share ``share`` times all words by weight; one that
    would exceed ``most_uses`` times its source stops there, and the others share the excess by weight.
    """
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fullest = Window.orderBy("limit_level", "source_no")
    weight = F.get(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights)).cast("int"))
    named = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_uses))
        .withColumn("limit_level", F.col("limit") / F.col("weight"))
    )
    # Sources reach their limit in the order of limit / weight. With those before a source at their
    # limits, the rest is shared at this level; the greatest such level is the final one.
    left = share * F.sum("source_size").over(every) - (F.sum("limit").over(fullest) - F.col("limit"))
    open_weight = F.sum("weight").over(every) - (F.sum("weight").over(fullest) - F.col("weight"))
    levels = named.withColumn("level", left / open_weight).withColumn("level", F.max("level").over(every))
    return levels.select("source", "source_no", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def permuted(position: Column, count: Column, key: Column) -> Column:
    """Image of ``position`` under a pseudorandom permutation of 0 .. ``count`` - 1.

    A swap-or-not shuffle: each round pairs every position with a partner, and a hash of the pair decides
    whether the two change places.
    """
    def step(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), count) - at, count)
        return F.when(F.xxhash64(key, turn, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), position, step)


def _placed(sizes: DataFrame) -> DataFrame:
    """Add the place of each document's first word in its source's row of words."""
    parts = sizes.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(_PARTS)))
    before = Window.partitionBy("source_no").orderBy("part")
    offsets = parts.groupBy("source_no", "part").agg(F.sum("size").alias("n")).select(
        "source_no", "part", (F.sum("n").over(before) - F.col("n")).alias("offset"))
    inside = Window.partitionBy("source_no", "part").orderBy("doc_id", "copy")
    return parts.withColumn("upto", F.sum("size").over(inside)).join(offsets, ["source_no", "part"]).withColumn(
        "begin", F.col("offset") + F.col("upto") - F.col("size")).drop("part", "upto", "offset")


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> DataFrame:
    """One row per slot of the mix: shard, slot, source_no and the block that fills it."""
    sources = targets.where("source_size > 0").select(
        "source_no", "target", "source_size", F.ceil(F.col("source_size") / block_words).alias("blocks")
    ).withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("bigint"))
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sources.withColumn("shards", F.ceil(F.sum("slots").over(every) / shard_slots)).where("slots > 0")
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = sources.withColumn("run", F.explode(F.expr(f"sequence(0, (slots - 1) div {_RUN})"))).repartition(tasks, "source_no", "run")
    slots = runs.withColumn("slot", F.explode(F.expr(f"sequence(run * {_RUN}, least(slots, (run + 1) * {_RUN}) - 1)")))
    key = F.xxhash64("source_no", F.lit(seed))
    return slots.select(
        F.pmod(F.xxhash64(key, "slot"), F.col("shards")).alias("shard"), "slot", "source_no",
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), key).alias("block"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_uses: int = MOST_USES,
                block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> Mix:
    """Choose the blocks of the mix and tell what each document (doc_id, text, source) gives to it.

    NULL and empty texts have no words and give none. A NULL source is a source of its own.
    Every row counts, repeated ones too. Runs on the same rows agree. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint")
    sizes = _numbered(docs.select("doc_id", "source", size.alias("size"), _text_hash())).withColumnRenamed("_copy", "copy").checkpoint()
    targets = source_targets(sizes, weights, share, most_uses).checkpoint()
    sized = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    draws = draw_blocks(targets, block_words, shard_slots, seed)
    used = draws.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"))

    cut = _placed(sized.where("size > 0")).withColumn(
        "block", F.explode(F.expr(f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})")))
    start = F.greatest(F.col("block") * block_words - F.col("begin"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("begin"), F.col("size"))
    kept = ["doc_id", "copy", "source", "size", "source_size", "target"]
    piece = F.when(F.col("times") > 0, F.struct(start.alias("start"), end.alias("end"), "times"))
    # The planner takes the drawn blocks for as few as the sources they are made from; they must not be broadcast.
    given = cut.join(used.hint("merge"), ["source_no", "block"], "left").groupBy(*kept).agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    wordless = sized.where("size = 0").select(*kept, F.expr("array()").cast(given.schema["pieces"].dataType).alias("pieces"))
    taken = F.aggregate("pieces", F.lit(0).cast("bigint"), lambda n, p: n + (p["end"] - p["start"]) * p["times"])
    return Mix(draws, given.unionByName(wordless).withColumn("taken", taken))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: the columns of ``docs``, with the words that each document gives.

    A document taken whole keeps its text as it is; of others, the chosen blocks remain. Where blocks are
    used twice, a second row holds them again. ``n_chars``, if present, follows the text.
    """
    chosen = mix_sources(docs, **options).documents.where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("copy").alias("_chosen_copy"), F.col("size").alias("_size"), F.col("pieces").alias("_pieces"))
    rows = _numbered(docs.select("*", _text_hash()))
    joined = rows.join(chosen, rows["doc_id"].eqNullSafe(chosen["_id"]) & (rows["_copy"] == chosen["_chosen_copy"]))
    uses = joined.withColumn("_use", F.explode(F.sequence(F.lit(1).cast("bigint"), F.array_max("_pieces.times"))))
    uses = uses.withColumn("_pieces", F.filter("_pieces", lambda p: p["times"] >= F.col("_use")))
    n_words = F.aggregate("_pieces", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    words = F.regexp_extract_all("text", F.lit(_WORD + _BLANK), F.lit(0))
    cut = uses.withColumn("_words", F.when(n_words < F.col("_size"), words))
    chunk = lambda p: F.slice(F.col("_words"), (p["start"] + 1).cast("int"), (p["end"] - p["start"]).cast("int"))
    rest = F.array_join(F.flatten(F.transform("_pieces", chunk)), "")
    cut = cut.withColumn("text", F.when(F.col("_words").isNull(), F.col("text")).otherwise(rest))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def document_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mix takes of every document, with its source's size and target."""
    mix = mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken")
