"""Corrections of past scrapes from captured browser sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import checkpoint_root
from kerbside.sources.parts import PART, SLICE, PartedTable


def replace_garage_days(table: PartedTable, captured: DataFrame) -> DataFrame:
    """Replace the stored snapshots of every garage and UTC day that ``captured`` has rows for.

    ``table`` holds raw garage rows by day of ``scrape_datetime``; only days with captured rows are written.
    Rows that were captured without a scrape time belong to no day and are left out. Returns the rows removed, added and
    left out for each day.
    """
    checkpoint_root(captured.sparkSession)
    day = F.to_date("scrape_datetime").alias("day")
    dated = captured.where("scrape_datetime is not null")
    parts = table.parts_of(dated)
    stored = table.rows(parts)
    taken = dated.select("id", day).distinct()

    none = F.lit(0).cast("bigint")
    # Rows are counted for each garage and day first, so that no stored row moves.
    per_garage = lambda rows: rows.groupBy("id", day).agg(F.count(F.lit(1)).alias("n"))
    counted = lambda rows, name: rows.groupBy("day").agg(F.sum("n").alias("n")).select(
        "day", *(F.col("n").alias(c) if c == name else none.alias(c) for c in ("removed", "added", "left_out")))
    changes = (
        counted(per_garage(stored).join(taken, ["id", "day"], "left_semi"), "removed")
        .union(counted(per_garage(dated), "added"))
        .union(counted(per_garage(captured.where("scrape_datetime is null")), "left_out"))
        .groupBy("day").agg(*(F.sum(c).alias(c) for c in ("removed", "added", "left_out")))
    ).checkpoint()  # counted before the stored rows go

    if parts:
        both = stored.withColumn("_new", F.lit(False)).unionByName(dated.withColumn("_new", F.lit(True)))
        # A part is a day, so the captured rows of a garage and day stand beside the stored ones.
        garage_day = Window.partitionBy(PART, SLICE, "id")
        replaced = table.sliced(both, "id").withColumn("_taken", F.max("_new").over(garage_day) & F.col("id").isNotNull())
        table.replace(replaced.where("_new or not _taken").drop("_new", "_taken"), parts)
    return changes
