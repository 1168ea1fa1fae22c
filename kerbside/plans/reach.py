"""How many different garages a country, day or week had, from stored hourly summaries.

Distinct counts don't add up: a garage seen in two hours is one garage of the day. So each hour keeps a
HyperLogLog sketch of its garage ids. Sketches merge to those of any longer period without the snapshots.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.sources.parts import PartedTable, day_part
from kerbside.sources.sinks import LayerStore

#: Sketches of 2^14 registers (16 KB at most) have a standard error of 0.8 %.
SKETCH_BITS = 14
GRAINS = ["hour", "day", "week", "all"]


def hourly_reach(raw_garages: DataFrame, load: str) -> DataFrame:
    """Rows and a sketch of the garage ids for each country and UTC scrape hour of one load."""
    rows = raw_garages.where(F.col("id").isNotNull() & F.col("scrape_datetime").isNotNull())
    hour = F.date_trunc("hour", "scrape_datetime").alias("hour")
    # Ids are hashed first, as sketches pass over empty texts.
    return rows.groupBy(F.lit(load).alias("load"), hour, F.col("address.country").alias("country")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.hll_sketch_agg(F.xxhash64("id"), SKETCH_BITS).alias("garages")
    )


def add_load(store: LayerStore, name: str, raw_garages: DataFrame, load: str) -> DataFrame:
    """Store the summaries of a load; returns those of all loads. Only days that it has rows of are written.

    ``load`` names the load. Summaries are kept for each load, so one that is stored again, after a failure
    for instance, counts once.
    """

    def once(summaries: DataFrame) -> DataFrame:
        row = F.max(F.struct("snapshots", "garages")).alias("row")
        return summaries.groupBy("load", "hour", "country").agg(row).select("load", "hour", "country", "row.*")

    return PartedTable(store, "audit", name, day_part("hour")).merge(hourly_reach(raw_garages, load), once)


def reach_rollup(summaries: DataFrame) -> DataFrame:
    """Snapshots and about how many garages there were, for each hour, day, week (from Monday) and in all, by country and together."""
    merged = [F.sum("snapshots").alias("snapshots"), F.hll_union_agg("garages").alias("garages")]
    levels, finer = [], summaries.withColumnRenamed("hour", "period_start")
    for grain in GRAINS:  # each from the one before, so that few sketches are merged again
        start = F.lit(None).cast("timestamp") if grain == "all" else F.date_trunc(grain, "period_start")
        finer = finer.withColumn("period_start", start).groupBy("period_start", "country").agg(*merged)
        together = finer.groupBy("period_start").agg(*merged).withColumn("country", F.lit(None).cast("string"))
        for df, all_countries in ((finer, False), (together, True)):
            garages = F.hll_sketch_estimate("garages").cast("double").alias("approx_garages")
            levels.append(df.select(F.lit(grain).alias("grain"), "period_start", F.lit(all_countries).alias("all_countries"), "country", "snapshots", garages))
    return reduce(DataFrame.unionByName, levels)
