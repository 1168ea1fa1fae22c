""""Latest" per key, in its two meanings.

``latest_rows`` keeps every row tied on the greatest time. ``latest_row`` keeps
exactly one row per key, by a total order.

Neither sorts or moves a key's whole history: a single garage can hold a large share
of all snapshots. Outdated rows are dropped first, as they are read; each task then drops
the rows that are not the latest it has seen of their key, and only the rest is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys share this many slots, so that the marks every task needs to know stay within some 20 MB.
SLOTS = 2**18


def _marks(key: str, time: Column) -> list[Column]:
    """Two bits, each in a number of its own, that stand for a key at one time."""
    hashed = F.xxhash64(key, time)
    places = (F.shiftrightunsigned(hashed, shift).bitwiseAND(F.lit(63)).cast("int") for shift in (58, 52))
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"), place) for place in places]


def without_outdated(df: DataFrame, key: str, time: Column) -> DataFrame:
    """``df`` without most of the rows that are older than the latest of their key.

    Keys are hashed to slots. A slot keeps two marks for the latest time of each of its keys, and
    rows that would leave other marks go. Even with a dozen keys to a slot, few outdated rows are
    left. The latest rows of every key stay; of a key without any time, all rows do.
    """
    slot = F.xxhash64(key).bitwiseAND(F.lit(SLOTS - 1))
    newest = df.groupBy(key).agg(F.max(time).alias("_newest"))
    reached = newest.select(slot.alias("_slot"), *(m.alias(f"_mark{i}") for i, m in enumerate(_marks(key, F.col("_newest"))))).groupBy("_slot").agg(
        *(F.bit_or(f"_mark{i}").alias(f"_reached{i}") for i in range(2)))
    marked = df.select("*", slot.alias("_slot"), *(m.alias(f"_mark{i}") for i, m in enumerate(_marks(key, time))))
    return marked.join(F.broadcast(reached), "_slot").where(
        " and ".join(f"_mark{i} & _reached{i} <> 0" for i in range(2))).select(*df.columns)


def latest_rows(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows whose time equals the greatest non-null time of their key; ties and
    repeats stay. Rows with a NULL key or time never qualify."""
    newest_first = Window.partitionBy(key).orderBy(F.col(ts).desc())
    # A filter on a rank is applied before the shuffle too, so few rows of each key move.
    known = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    ranked = without_outdated(known, key, F.col(ts)).withColumn("_rank", F.rank().over(newest_first))
    return ranked.where("_rank = 1").select(*df.columns)


def latest_row(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the greatest by ``order`` (a sequence of columns,
    compared left to right, NULL lowest), further ties broken by the remaining
    columns so the pick is deterministic. NULL keys form one group."""
    rest = [F.col(c) for c in df.columns if c != key]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*rest).alias("_row"))
    best = without_outdated(df, key, order[0]).groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(key, *[F.col(f"_best._row.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)
