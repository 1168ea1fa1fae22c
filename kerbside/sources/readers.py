"""Typed scans of the raw inputs: garage snapshots, place fetches, tariff zones,
capture entries, whole capture files and GeoJSON feature tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources import schemas

# File names of the raw inputs inside a source folder.
RAW_FILES = {
    "garages": "garage_snapshots",
    "places": "place_fetches",
    "tariffs": "tariff_zones",
    "har_entries": "har_entries",
}


def read_typed(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet") -> DataFrame:
    """Read files with a declared schema; absent fields read as NULL."""
    reader = spark.read.schema(ddl)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def read_raw_garages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_typed(spark, path, schemas.RAW_GARAGES_DDL, fmt)


def read_raw_places(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_typed(spark, path, schemas.RAW_PLACES_DDL, fmt)


def read_raw_tariffs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Zones with their ordered key/value tariff lists, read positionally so that no
    key is renamed, sorted or deduplicated."""
    return read_typed(spark, path, schemas.RAW_TARIFFS_DDL, fmt)


def read_har_entries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_typed(spark, path, schemas.HAR_ENTRIES_DDL, fmt)


def scan_har_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``log.entries`` element of whole HAR capture files, in file order.

    ``capture_file`` is the file's path, or NAME for files in a folder ``capture_file=NAME``.
    A multi-line JSON file cannot be split, so each file is read by one task; the
    job scales with the number of files.
    """
    files = spark.read.schema(f"{schemas.HAR_FILE_DDL}, capture_file string").option("multiLine", True).json(path)
    entries = files.select(
        F.coalesce("capture_file", "_metadata.file_path").alias("capture_file"),
        F.posexplode("log.entries").alias("entry_pos", "entry"),
    )
    return entries.select(
        "capture_file",
        F.col("entry_pos").cast("bigint").alias("entry_pos"),
        F.try_to_timestamp(F.col("entry.startedDateTime")).alias("started_at"),
        F.col("entry.request").alias("request"),
        F.col("entry.response").alias("response"),
    )


def scan_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON features, one per line, with ``geometry`` and ``properties`` kept as
    JSON text; read fields with ``get_json_object`` or ``from_json`` later."""
    return spark.read.schema(schemas.GEOJSON_FEATURE_DDL).option("mode", "PERMISSIVE").json(path)


class RawTables:
    """The four raw inputs of one source folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.fmt = fmt

    def path(self, key: str) -> str:
        return f"{self.source_dir}/{RAW_FILES[key]}.{self.fmt}"

    @cached_property
    def garages(self) -> DataFrame:
        return read_raw_garages(self.spark, self.path("garages"), self.fmt)

    @cached_property
    def places(self) -> DataFrame:
        return read_raw_places(self.spark, self.path("places"), self.fmt)

    @cached_property
    def tariffs(self) -> DataFrame:
        return read_raw_tariffs(self.spark, self.path("tariffs"), self.fmt)

    @cached_property
    def har_entries(self) -> DataFrame:
        return read_har_entries(self.spark, self.path("har_entries"), self.fmt)
