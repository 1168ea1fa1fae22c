"""Exact medians and rank quantiles per group, without gathering a group's values.

``percentile`` collects every value of a group into one buffer, and a sort window
sends the whole group to one task; either breaks when one garage holds a third of
all rows. Here each group is first reduced to its distinct values with counts (a
map-side combined aggregate), running counts over those distinct values locate the
wanted positions, and the value at a position is the least value whose running
count reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct non-null values per group with their counts, running counts and the
    group size ``_n``."""
    vc = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return vc.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))


def value_at(position: Column, value: str) -> Column:
    """Aggregate: the value at a 1-based position in ascending order."""
    return F.min(F.when(F.col("_cum") >= position, F.col(value)))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, ranks: dict[str, float], median: str | None = None) -> DataFrame:
    """Per group: ``_n`` values, the median (mean of the two middle values when even)
    and, for each ``name: q``, the value at position ceil(q x n)."""
    vc = value_counts(df, keys, value)
    n = F.col("_n")
    aggs = [F.first("_n").alias("_n")]
    if median:
        lower = F.floor((n + 1) / 2)
        upper = F.floor(n / 2) + 1
        aggs.append(((value_at(lower, value) + value_at(upper, value)) / 2.0).alias(median))
    for name, q in ranks.items():
        pos = F.greatest(F.ceil(n * F.lit(q)), F.lit(1))
        aggs.append(value_at(pos, value).alias(name))
    return vc.groupBy(*keys).agg(*aggs)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    return exact_quantiles(df, keys, value, {}, median=name).drop("_n")
