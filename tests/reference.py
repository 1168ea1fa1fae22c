"""Compare a Spark result with reference SQL run in DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ["garage_snapshots", "place_fetches", "tariff_zones", "har_entries"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalised(rows, digits: int = 6) -> Counter:
    return Counter(repr(tuple(_norm(v, digits) for v in r)) for r in rows)


def _flat(v):
    if isinstance(v, (list, tuple)):
        out = []
        for x in v:
            out.extend(_flat(x))
        return out
    return [v]


def _close(a: list, b: list) -> bool:
    """Rows equal except for floats that agree to a relative 1e-9."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _pair_off(missing: Counter, extra: Counter, want_rows: dict, got_rows: dict) -> None:
    """Remove missing/unexpected pairs that differ only in float rounding."""
    for m in list(missing):
        for e in list(extra):
            if missing[m] and extra[e] and _close(want_rows[m], got_rows[e]):
                n = min(missing[m], extra[e])
                missing[m] -= n
                extra[e] -= n
    missing += Counter()
    extra += Counter()


def assert_same_rows(spark_df, source_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = duckdb_rows(source_dir, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    spark_rows = spark_df.collect()
    got = normalised(spark_rows, digits)
    want = normalised(expected, digits)
    missing = want - got
    extra = got - want
    if missing and extra:
        want_rows = {repr(tuple(_norm(v, digits) for v in r)): _flat(_norm(list(r), 15)) for r in expected}
        got_rows = {repr(tuple(_norm(v, digits) for v in r)): _flat(_norm(list(r), 15)) for r in spark_rows}
        _pair_off(missing, extra, want_rows, got_rows)
        missing = +missing
        extra = +extra
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
