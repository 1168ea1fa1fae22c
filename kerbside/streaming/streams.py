"""Structured Streaming jobs over raw inputs arriving as files.

Each stream reads with the declared raw schema and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off. Stateful results
(first occurrence, latest state, window aggregates) run in ``update`` mode; each
micro-batch's updates are written to their own ``batch_id=N`` folder, replaced
whole if the batch is replayed after a failure, so a replay never duplicates. The
readable table is a view that keeps, per key, the row the state would hold now.
Deduplicated fetches also go to the raw place table, every batch as a part of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.plans import capture, model_set
from kerbside.sources import schemas
from kerbside.sources.sinks import LayerStore


def stream_home(spark: SparkSession, name: str, source: str, root: str | None = None) -> str:
    """Folder for one stream's sink and checkpoint, stable for a given source."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{(root or LayerStore(spark).root)}/streams/{name}-{tag}"


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file-stream source accepts: a folder as is, a single file as a
    glob matching just that file (new files appear as new matches)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and not fs.getFileStatus(hadoop_path).isDirectory():
        return path + "*"
    return path


def _batch_writer(sink_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{sink_dir}/batch_id={batch_id}"
        )

    return write


def _run(query_builder, trigger_once: bool) -> StreamingQuery:
    query = query_builder.trigger(availableNow=True).start() if trigger_once else query_builder.start()
    if trigger_once:
        query.awaitTermination()
    return query


# ---- capture extraction ---------------------------------------------------------

def start_capture_extraction(
    spark: SparkSession, entries_path: str, home: str, trigger_once: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Stream capture entries into per-(file, id) first occurrences.

    The state keeps, per capture file and id, the candidate with the least
    (entry position, list position); an earlier entry arriving late replaces it.
    """
    reader = spark.readStream.schema(schemas.HAR_ENTRIES_DDL)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    entries = reader.parquet(stream_source(spark, entries_path))
    cands = capture.capture_candidates(entries)
    named = cands.where(F.col("id").isNotNull() & (F.col("id") != ""))
    payload = F.struct("garage", "scrape_datetime", "parking_from", "parking_to", "entry_pos", "garage_pos")
    first = named.groupBy("capture_file", "id").agg(F.min_by(payload, F.struct("entry_pos", "garage_pos")).alias("_first"))
    builder = (
        first.writeStream.outputMode("update")
        .option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(_batch_writer(f"{home}/sink"))
    )
    return _run(builder, trigger_once)


def read_capture_extraction(spark: SparkSession, home: str) -> DataFrame:
    """The extracted raw garage rows: one per (capture file, id)."""
    updates = spark.read.parquet(f"{home}/sink")
    order = F.struct(F.col("_first.entry_pos"), F.col("_first.garage_pos"))
    best = updates.groupBy("capture_file", "id").agg(F.min_by(F.col("_first"), order).alias("_first"))
    return capture.garage_rows(best.select("capture_file", "id", "_first.*")).select(*capture.OUTPUT_COLUMNS)


# ---- latest garage state --------------------------------------------------------

STATE_COLUMNS = [
    "location_id",
    "scrape_datetime_cet",
    "parking_from_cet",
    "name",
    "latitude",
    "longitude",
    "hourly_price",
    "available_spaces",
    "total_spaces",
    "utilization_rate",
]


def _state_order() -> Column:
    rest = [c for c in STATE_COLUMNS if c not in ("location_id", "scrape_datetime_cet", "parking_from_cet", "hourly_price", "available_spaces")]
    return F.struct(
        F.col("scrape_datetime_cet"), F.col("parking_from_cet"), F.col("hourly_price"), F.col("available_spaces"),
        *[F.col(c) for c in rest],
    )


def start_latest_garage_state(
    spark: SparkSession, garages_path: str, home: str, trigger_once: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Keep, per garage, the snapshot with the greatest scrape time (then window
    start, price and free spaces); late, older rows never replace it."""
    reader = spark.readStream.schema(schemas.RAW_GARAGES_DDL)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    staged = model_set.stage_garages(reader.parquet(stream_source(spark, garages_path))).where(F.col("scrape_datetime_cet").isNotNull())
    state = staged.select(*STATE_COLUMNS).groupBy("location_id").agg(F.max(F.struct(_state_order().alias("o"), F.struct(*STATE_COLUMNS).alias("row"))).alias("_best"))
    state = state.select("location_id", F.col("_best.row").alias("_row"))
    builder = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(_batch_writer(f"{home}/sink"))
    )
    return _run(builder, trigger_once)


def read_latest_garage_state(spark: SparkSession, home: str) -> DataFrame:
    updates = spark.read.parquet(f"{home}/sink").select("_row.*")
    best = updates.groupBy("location_id").agg(F.max(F.struct(_state_order().alias("o"), F.struct(*STATE_COLUMNS).alias("row"))).alias("_b"))
    return best.select("_b.row.*")


# ---- hourly utilization windows -------------------------------------------------


def start_hourly_utilization(
    spark: SparkSession, garages_path: str, home: str, trigger_once: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Per garage and tumbling scrape hour: what each micro-batch adds to the window.

    Counts, sums and minima of the batches are combined when the windows are read, so a row
    counts however late it comes, and the stream keeps no state."""
    reader = spark.readStream.schema(schemas.RAW_GARAGES_DDL)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    staged = model_set.stage_garages(reader.parquet(stream_source(spark, garages_path))).where(
        F.col("location_id").isNotNull() & F.col("scrape_datetime_cet").isNotNull()
    )
    write = _batch_writer(f"{home}/sink")

    def write_parts(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy("location_id", F.window("scrape_datetime_cet", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.sum("utilization_rate").alias("utilization_sum"),
            F.count("utilization_rate").alias("utilization_rows"),
            F.min("available_spaces").alias("min_available"),
        )
        write(parts.select("location_id", F.col("w.start").alias("window_start"), *parts.columns[2:]), batch_id)

    builder = staged.writeStream.option("checkpointLocation", f"{home}/checkpoint").foreachBatch(write_parts)
    return _run(builder, trigger_once)


def read_hourly_utilization(spark: SparkSession, home: str) -> DataFrame:
    """Every window: snapshots, mean utilization and least free spaces over all batches."""
    parts = spark.read.parquet(f"{home}/sink")
    return parts.groupBy("location_id", "window_start").agg(
        F.sum("snapshots").alias("snapshots"),
        F.try_divide(F.sum("utilization_sum"), F.sum("utilization_rows")).alias("avg_utilization"),
        F.min("min_available").alias("min_available"),
    )


# ---- place fetch deduplication --------------------------------------------------


def start_place_fetch_dedup(
    spark: SparkSession,
    places_path: str,
    home: str,
    trigger_once: bool = True,
    max_files: int | None = None,
    deliver: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Pass place fetches on, dropping exact repeats across batches and restarts (all
    21 columns compared, NULLs equal).

    ``deliver(rows, batch_id)`` gets every batch's new rows; after a failure it can get
    a batch again, with the same rows."""
    reader = spark.readStream.schema(schemas.RAW_PLACES_DDL)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    distinct = reader.parquet(stream_source(spark, places_path)).dropDuplicates()
    write = _batch_writer(f"{home}/sink")

    def write_and_deliver(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if deliver:
            stored = batch.sparkSession.read.schema(schemas.RAW_PLACES_DDL).parquet(f"{home}/sink/batch_id={batch_id}")
            deliver(stored, batch_id)

    builder = (
        distinct.writeStream.outputMode("append")
        .option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(write_and_deliver)
    )
    return _run(builder, trigger_once)


def read_place_fetch_dedup(spark: SparkSession, home: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_PLACES_DDL).parquet(f"{home}/sink").drop("batch_id")
