"""Exact global tiles (``NTILE``) without funnelling all rows through one task.

Spark's ``ntile`` over an unpartitioned window moves every row into a single
partition. Here the rows are range-partitioned on the sort order and sorted inside
each partition; ``monotonically_increasing_id`` then carries the partition index in
its upper bits and the row's place in the partition in its lower bits. The result
is checkpointed, so the sampled boundaries and numbers stay fixed, and a table of
per-partition counts (one row per partition) turns local numbers into global
positions. With n rows and k tiles, q = n div k and m = n mod k, the first m tiles
hold q + 1 rows and the rest q, exactly as ``NTILE`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import checkpoint_root

_LOCAL_BITS = 33


def global_positions(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (0-based position in the total order) and ``_n`` (row count).

    Rows equal in every ordering column take adjacent positions in any order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    numbered = numbered.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # One row per partition: a size bound by construction, safe to broadcast.
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_c").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_c").over(Window.partitionBy()).alias("_n"),
    )
    placed = numbered.join(F.broadcast(offsets), "_part")
    return placed.withColumn("_pos", F.col("_offset") + F.col("_local")).drop("_mid", "_part", "_local", "_offset")


def tile_of_position(pos: Column, n: Column, k: int) -> Column:
    """1-based tile of a 0-based position among n rows split into k tiles."""
    q = F.floor(n / k).cast("bigint")
    m = (n - q * k).cast("bigint")
    big = m * (q + 1)
    safe_q = F.greatest(q, F.lit(1))
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(m + F.floor((pos - big) / safe_q) + 1).cast("bigint")


def exact_ntile(df: DataFrame, k: int, order: Sequence[Column], name: str = "bucket") -> DataFrame:
    """``NTILE(k) OVER (ORDER BY order)`` computed on all partitions at once."""
    placed = global_positions(df, order)
    return placed.withColumn(name, tile_of_position(F.col("_pos"), F.col("_n"), k)).drop("_pos", "_n")
