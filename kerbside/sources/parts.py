"""Tables stored in parts, such as days, that are replaced one by one.

A part is a partition of the catalog table with a folder of its own. A change writes the new
rows of the parts it touches to fresh folders and then points these parts there; all
other parts keep their files. All rows of a key lie in one part, so a reader finds each key
as it was or as it will be, never missing or doubled. A change that breaks off half-way leaves
whole parts, old or new, and is completed by making it again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.session import run_token
from kerbside.sources.sinks import LayerStore, TableRef

PART = "table_part"
#: Number of a slice of a part. All rows of a key lie in one slice, and several tasks share a large part.
SLICE = "_slice"
SLICES = 4
#: Parts of tables that are parted by key. Another number needs a new table.
KEY_PARTS = 32
_NO_DAY = "none"


def day_part(time: str) -> Column:
    """Parts for each UTC day of ``time``, and one for rows without it."""
    return F.coalesce(F.date_format(time, "yyyy-MM-dd"), F.lit(_NO_DAY))


def key_part(key: str, parts: int = KEY_PARTS) -> Column:
    """``parts`` parts of about as many keys each."""
    return F.lpad(F.pmod(F.xxhash64(key), F.lit(parts)).cast("string"), 4, "0")


class PartedTable:
    """One table of a ``store``; ``part`` tells a row's part from its columns."""

    def __init__(self, store: LayerStore, layer: str, name: str, part: Column):
        self.spark, self.store, self.layer, self.name, self.part = store.spark, store, layer, name, part
        self.qualified = TableRef(layer, name).qualified

    def exists(self) -> bool:
        return self.store.exists(self.layer, self.name)

    def rows(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The stored rows, of some parts or of all."""
        table = self.spark.table(self.qualified)
        return (table if parts is None else table.where(F.col(PART).isin(list(parts)))).drop(PART)

    def folders(self) -> dict[str, str]:
        """Where each part is stored now."""
        found = {file.rsplit("/", 1)[0] for file in self.spark.table(self.qualified).inputFiles()}
        return {folder.rsplit("=", 1)[1]: folder for folder in found}

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts that ``rows`` belong to."""
        return sorted(r[0] for r in rows.select(self.part).distinct().collect())

    def _known(self) -> set[str]:
        return {r.partition.split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified}").collect()}

    def _create(self, rows: DataFrame) -> None:
        self.store.create_database(self.layer)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified} ({columns}, {PART} string) USING parquet "
            f"PARTITIONED BY ({PART}) LOCATION '{self.store.table_dir(self.layer, self.name)}/_parts'")

    def sliced(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with their part and slice, moved so that each slice of a part lies in one task.

        Work grouped by part, slice and ``key`` needs no further shuffle, and ``replace`` stores its
        result as it lies.
        """
        return rows.withColumn(PART, self.part).withColumn(SLICE, F.pmod(F.xxhash64(key), F.lit(SLICES))).repartition(PART, SLICE)

    def replace(self, rows: DataFrame, parts: Iterable[str]) -> DataFrame:
        """Make ``rows`` the whole content of ``parts``, which must hold them all; returns the table's rows.

        ``rows`` may be made from the table itself, and may be ``sliced``. A part left without rows goes.
        """
        if not self.exists():
            self._create(rows.drop(PART, SLICE))
        folder = f"{self.store.table_dir(self.layer, self.name)}/_v={run_token()}"
        if SLICE in rows.columns:
            placed = rows.select(*(c for c in rows.columns if c not in (PART, SLICE)), PART)
        else:
            # Large parts are written by several tasks, small ones share a task.
            placed = rows.withColumn(PART, self.part).hint("rebalance", PART)
        placed.write.partitionBy(PART).parquet(folder)
        filled = {r[0] for r in self.spark.read.schema(placed.schema).parquet(folder).select(PART).distinct().collect()}
        known, place = self._known(), lambda p: f"PARTITION ({PART} = '{p}')"
        if added := sorted(filled - known):
            self.spark.sql(f"ALTER TABLE {self.qualified} ADD " + " ".join(f"{place(p)} LOCATION '{folder}/{PART}={p}'" for p in added))
        for part in sorted(filled & known):
            self.spark.sql(f"ALTER TABLE {self.qualified} {place(part)} SET LOCATION '{folder}/{PART}={part}'")
        if emptied := sorted(known & set(parts) - filled):
            self.spark.sql(f"ALTER TABLE {self.qualified} DROP " + ", ".join(map(place, emptied)))
        self.spark.catalog.refreshTable(f"{self.layer}.{self.name}")
        return self.rows()

    def merge(self, batch: DataFrame, reduce: Callable[[DataFrame], DataFrame], key: str | None = None) -> DataFrame:
        """Bring ``batch`` into the table: ``reduce`` makes the new content of the parts it touches from their rows and the batch.

        With a ``key``, ``reduce`` gets ``sliced`` rows and should group by part and slice too.
        """
        parts, rows = [], batch
        if self.exists():
            parts = self.parts_of(batch)
            if not parts:
                return self.rows()
            rows = self.rows(parts).unionByName(batch)
        return self.replace(reduce(self.sliced(rows, key) if key else rows), parts)
