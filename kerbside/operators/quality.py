"""Declarative data checks that run as DataFrame aggregations.

A check spec names a table, a test and a column. ``run_suite`` evaluates all of them in one
pass: each table is read once, and each of its rows gives what its checks need, such as a key
to count or a fault. One shuffle then brings equal keys together, also those of a child and its
parent table. A failing check never stops the others. Each ``check_*`` function returns the
offending rows themselves, for inspection.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    keys = parent.select(F.col(field_name).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_unique_combination(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_between(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    return df.where(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))


def check_pair_less(df: DataFrame, a: str, b: str, or_equal: bool = False) -> DataFrame:
    """Rows where ``a < b`` (or ``<=``) does not hold; one NULL side fails, both
    NULL is skipped."""
    holds = (F.col(a) <= F.col(b)) if or_equal else (F.col(a) < F.col(b))
    both_null = F.col(a).isNull() & F.col(b).isNull()
    return df.where(~both_null & ~F.coalesce(holds, F.lit(False)))


@dataclass
class Check:
    table: str
    test: str
    column: str
    severity: str = "error"
    params: dict = field(default_factory=dict)


def _fault(check: Check) -> Column | None:
    """Whether a row fails a check by itself; NULL for checks that compare keys."""
    c = F.col(check.column) if check.test != "unique_combination" else None
    if check.test == "not_null":
        return c.isNull()
    if check.test == "between":
        return c.isNotNull() & ~c.between(check.params["lo"], check.params["hi"])
    if check.test == "pair_less":
        other = F.col(check.params["other"])
        holds = (c <= other) if check.params.get("or_equal") else (c < other)
        return ~(c.isNull() & other.isNull()) & ~F.coalesce(holds, F.lit(False))
    return None


def _notes(number: int, check: Check) -> list[tuple[str, Column]]:
    """What rows have to tell for a check: (table, note), NULL where a row has nothing to tell.

    A note holds the check's number, a key, and whether the key stands in a parent table.
    """

    def note(tells: Column, columns: list[str], parent: bool = False) -> Column:
        key = F.array(*(F.col(c).cast("string") for c in columns)) if columns else F.lit(None).cast("array<string>")
        return F.when(tells, F.struct(F.lit(number).alias("number"), key.alias("key"), F.lit(parent).alias("parent")))

    fault = _fault(check)
    if fault is not None:
        return [(check.table, note(fault, []))]
    if check.test == "unique_combination":
        return [(check.table, note(F.lit(True), check.params["columns"]))]
    filled = F.col(check.column).isNotNull()
    if check.test == "unique":
        return [(check.table, note(filled, [check.column]))]
    if check.test == "accepted_values":
        return [(check.table, note(filled & ~F.col(check.column).isin(*check.params["values"]), [check.column]))]
    if check.test == "relationship":
        field_name = check.params["field"]
        return [(check.table, note(filled, [check.column])), (check.params["to"], note(F.col(field_name).isNotNull(), [field_name], parent=True))]
    raise ValueError(f"unknown test {check.test}")


def run_suite(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Evaluate every check; one row per check with its failure count and status."""
    by_table: dict[str, list[Column]] = {}
    for number, check in enumerate(checks):
        for table, note in _notes(number, check):
            by_table.setdefault(table, []).append(note)
    told = [tables[table].select(F.explode(F.array(*notes)).alias("note")).where("note is not null").select("note.*") for table, notes in by_table.items()]
    keys = reduce(DataFrame.unionAll, told).groupBy("number", "key").agg(
        F.count_if(~F.col("parent")).alias("n"), F.count_if("parent").alias("parents"))

    numbers = lambda *tests: F.col("number").isin([i for i, c in enumerate(checks) if c.test in tests])
    failed = (
        F.when(numbers("unique", "unique_combination"), (F.col("n") > 1).cast("bigint"))
        .when(numbers("accepted_values"), 1)
        .when(numbers("relationship"), F.when(F.col("parents") == 0, F.col("n")).otherwise(0))
        .otherwise(F.col("n"))
    )
    failures = keys.groupBy("number").agg(F.sum(failed).alias("failures"))
    names = spark.createDataFrame(
        [(i, c.table, c.test, c.column, c.severity) for i, c in enumerate(checks)],
        "number int, table_name string, test string, column_name string, severity string")
    result = names.join(failures, "number", "left").withColumn("failures", F.coalesce("failures", F.lit(0)).cast("bigint")).drop("number")
    status = F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail")
    return result.withColumn("status", status)
