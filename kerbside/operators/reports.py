"""Small report helpers: sorted top-k over a profile and a quick preview.

A limit here is the feature itself (a "top 20 garages" report, a look at a few
rows); the jobs that build tables never cap rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans this as a per-partition
    top-k merged on one task, so only k rows per partition move."""
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int | None = None) -> DataFrame:
    """Any ``n`` rows, or the whole table when ``n`` is None."""
    return df if n is None else df.limit(n)
