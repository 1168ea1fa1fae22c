"""The previous row of every row in a per-key order, without a window over a
whole key.

Rows are range-partitioned on (key, order), so a hot key's rows spread over many
partitions. Inside each (key, partition) slice a ``lag`` window finds the previous
row; the first row of a slice takes the last row of the key's preceding slice,
found in a table with one row per (key, partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import checkpoint_root


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carried: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_prev`` (a struct of ``carried`` columns of the previous row in
    ascending ``order`` within ``keys``, NULL for a key's first row).

    Order columns sort ascending with NULLs first; rows equal in all of them are
    taken in any order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    ranged = df.repartitionByRange(parts, *sort_cols).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)

    payload = F.struct(*[F.col(c) for c in carried])
    w = Window.partitionBy(*keys, "_slice").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = ranged.withColumn("_prev", F.lag(payload).over(w)).withColumn("_rn", F.row_number().over(w))

    # One row per (key, slice): its last row. A key spans at most `parts` slices.
    ordering = F.struct(*[F.col(c) for c in order])
    last = ranged.groupBy(*keys, "_slice").agg(F.max_by(payload, ordering).alias("_last"))
    before = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice"))
    ).select(*keys, "_slice", "_carry")

    joined = local.join(before, [*keys, "_slice"], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn("_prev", prev).drop("_carry", "_rn", "_slice")
