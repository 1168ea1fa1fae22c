"""Sinks: newline-delimited JSON exports and the layered table store.

Every built table is published as a new version folder. Only when that folder is
complete does the catalog table switch to it (``ALTER TABLE … SET LOCATION``), so
readers never see a half-written table, and a restarted run that reuses its run
id skips the tables it already finished. ``RunRecord`` remembers that id.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbside.session import run_token, warehouse_root

# Offset written into the export's time text: a fixed +01:00, no daylight saving.
EXPORT_OFFSET = "+01:00"
EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def write_ndjson(df: DataFrame, folder: str, run_ts: str | None = None, prefix: str = "garages") -> tuple[str, int]:
    """Write one JSON object per line into ``folder/prefix_<run time>``.

    NULL fields are written as explicit ``null`` and instants as local time at a
    fixed +01:00 offset. The files are compressed with gzip, since every line repeats all
    field names. Returns the written folder and the number of rows.
    """
    run_ts = run_ts or run_token()
    target = f"{folder.rstrip('/')}/{prefix}_{run_ts}"
    written = Observation(f"ndjson_{run_ts}")
    (
        df.observe(written, F.count(F.lit(1)).alias("rows"))
        .write.mode("errorifexists")
        .option("compression", "gzip")
        .option("ignoreNullFields", "false")
        .option("timeZone", EXPORT_OFFSET)
        .option("timestampFormat", EXPORT_TIME_FORMAT)
        .json(target)
    )
    return target, int(written.get["rows"])


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _nullable(schema):
    """The schema as Parquet stores it: every top-level field nullable."""
    from pyspark.sql.types import StructField, StructType

    return StructType([StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when a file below the paths is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    seen = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", F.unix_micros("modificationTime")))).first()
    return "-".join(str(v) for v in seen)


class RunRecord:
    """Which runs of one job over the same input have started and finished.

    A job that was stopped finds its run id here when it starts again. One job must not
    run twice at the same time over the same input.
    """

    def __init__(self, spark: SparkSession, root: str, job: str, inputs: list[str]):
        self.spark = spark
        tag = hashlib.sha1("|".join([*inputs, files_digest(spark, inputs)]).encode()).hexdigest()[:12]
        self.folder = f"{root}/runs/{job}-{tag}"

    def unfinished(self) -> str | None:
        """The latest run that started and never finished."""
        if not _fs_exists(self.spark, self.folder):
            return None
        runs = self.spark.read.schema("run_id string, finished boolean").parquet(self.folder)
        still_open = runs.groupBy("run_id").agg(F.bool_or("finished").alias("done")).where("not done")
        return still_open.agg(F.max("run_id")).first()[0]

    def note(self, run_id: str, finished: bool) -> None:
        self.spark.range(1).select(F.lit(run_id).alias("run_id"), F.lit(finished).alias("finished")).write.mode("append").parquet(self.folder)


@dataclass(frozen=True)
class TableRef:
    layer: str
    name: str

    @property
    def qualified(self) -> str:
        return f"`{self.layer}`.`{self.name}`"


class LayerStore:
    """Tables grouped in one catalog database per layer (raw, staging, dwh, datamart).

    ``root`` defaults to the session's warehouse folder. Version folders of earlier
    runs are kept; removing them is left to the operator.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.run_id = run_id or run_token()

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}.db/{name}"

    def version_dir(self, layer: str, name: str) -> str:
        return f"{self.table_dir(layer, name)}/_v={self.run_id}"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(TableRef(layer, name).qualified)

    def is_finished(self, layer: str, name: str) -> bool:
        """True when this run already wrote the table completely."""
        return _fs_exists(self.spark, self.version_dir(layer, name) + "/_SUCCESS")

    def create_database(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}.db'")

    def _point_table(self, layer: str, name: str, path: str, schema=None) -> None:
        ref = TableRef(layer, name)
        self.create_database(layer)
        if self.exists(layer, name):
            current = self.spark.table(ref.qualified).schema
            written = schema if schema is not None else self.spark.read.parquet(path).schema
            if [(f.name, f.dataType) for f in current] == [(f.name, f.dataType) for f in written]:
                self.spark.sql(f"ALTER TABLE {ref.qualified} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(f"{layer}.{name}")
                return
            self.spark.sql(f"DROP TABLE {ref.qualified}")
        self.spark.sql(f"CREATE TABLE {ref.qualified} USING parquet LOCATION '{path}'")

    def publish(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace a table whole with ``df`` and return the stored table.

        The rows go to a fresh version folder first; the table is switched to it
        only once the write has committed. A rerun with the same run id reuses a
        finished folder instead of rebuilding it.
        """
        path = self.version_dir(layer, name)
        if not self.is_finished(layer, name):
            df.write.mode("overwrite").parquet(path)
        self._point_table(layer, name, path, _nullable(df.schema))
        return self.table(layer, name)

    def publish_lazy(self, make, layer: str, name: str) -> DataFrame:
        """Like ``publish``, but builds the DataFrame only if this run has not
        already finished the table, so a resumed run skips finished tables."""
        if self.is_finished(layer, name):
            self._point_table(layer, name, self.version_dir(layer, name))
            return self.table(layer, name)
        return self.publish(make(), layer, name)

    def recreate(self, df: DataFrame, layer: str, name: str, database: str | None = None) -> DataFrame:
        """Drop the table if present, then create it anew from ``df``."""
        db = database or layer
        self.create_database(db)
        self.spark.sql(f"DROP TABLE IF EXISTS {TableRef(db, name).qualified}")
        path = self.version_dir(db, name)
        if not self.is_finished(db, name):
            df.write.mode("overwrite").parquet(path)
        self.spark.sql(f"CREATE TABLE {TableRef(db, name).qualified} USING parquet LOCATION '{path}'")
        return self.table(db, name)

    def create_typed(self, layer: str, name: str, ddl: str, comment: str, replace: bool = False) -> None:
        """Create an empty typed table, if absent, or replace it."""
        self.create_database(layer)
        ref = TableRef(layer, name)
        if replace:
            self.spark.sql(f"DROP TABLE IF EXISTS {ref.qualified}")
        location = f"{self.table_dir(layer, name)}/_data"
        safe_comment = comment.replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ref.qualified} ({ddl}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') COMMENT '{safe_comment}' LOCATION '{location}'"
        )

    def load(self, df: DataFrame, layer: str, name: str, replace: bool) -> DataFrame:
        """Append ``df`` to a typed table, or clear the table first in replace mode."""
        ref = TableRef(layer, name)
        columns = [f.name for f in self.spark.table(ref.qualified).schema]
        df.select(*columns).write.insertInto(ref.qualified, overwrite=replace)
        self.spark.catalog.refreshTable(f"{layer}.{name}")
        return self.table(layer, name)

    def load_part(self, df: DataFrame, layer: str, name: str, part: str) -> None:
        """Put ``df`` into a typed table as a named part. Loading a part again replaces
        its rows, so a repeated delivery adds nothing."""
        columns = [f.name for f in self.table(layer, name).schema]
        df.select(*columns).write.mode("overwrite").parquet(f"{self.table_dir(layer, name)}/_data/part-{part}")
        self.spark.catalog.refreshTable(f"{layer}.{name}")

    def clear(self, layer: str, name: str, drop: bool = False) -> None:
        """Delete all rows of a table, or drop it."""
        ref = TableRef(layer, name)
        if drop:
            self.spark.sql(f"DROP TABLE IF EXISTS {ref.qualified}")
        elif self.exists(layer, name):
            # The tables live at explicit locations, where TRUNCATE is not allowed:
            # overwrite with no rows instead.
            empty = self.spark.createDataFrame([], self.spark.table(ref.qualified).schema)
            empty.write.insertInto(ref.qualified, overwrite=True)
            self.spark.catalog.refreshTable(f"{layer}.{name}")
