"""Repeated lines against a plain count of every line."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from kerbside.llm import lines


def plain(rows: list[tuple], min_docs: int = 3, min_chars: int = 20) -> dict[int, tuple]:
    """doc_id: (text, n_lines, n_dropped) for rows with unique ids."""
    ascii_lower = {c: c + 32 for c in range(65, 91)}
    key = lambda line: line.strip(" \t\n\v\f\r").translate(ascii_lower)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    last = {k: max(ids) for k, ids in holders.items() if len(ids) >= min_docs and len(k) >= min_chars}
    out = {}
    for doc_id, text in rows:
        every = (text or "").split("\n")
        kept = [line for line in every if last.get(key(line), doc_id) == doc_id]
        out[doc_id] = (None if text is None else "\n".join(kept), len(every), len(every) - len(kept))
    return out


def found(docs) -> dict[int, tuple]:
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_repeated_lines(docs).collect()}


def test_documents_keep_what_a_plain_count_leaves(spark):
    rng = random.Random(3)
    common = ["All rights reserved, see below", "  ALL rights reserved, SEE below\t", "éééééééééééééééééééé", "ÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ",
              "nineteen characters", "exactly twenty chars", "", "\u00a0exactly twenty chars", "a line that two documents have"]
    rows = [(i, "\n".join(rng.choice(common[:8]) for _ in range(rng.randrange(6)))) for i in range(200)]
    rows += [(500, None), (501, ""), (502, common[8]), (503, common[8]), (504, "\n".join(common[:8] * 3000)), (505, "\r\n\n"), (506, "exactly twenty chars")]
    got = found(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert got == plain(rows)
    assert got[502][2] == 0 and got[504][2] == 3000


def test_repeated_rows_missing_ids_and_other_columns(spark):
    line = "the same line everywhere"
    rows = [(1, line, "x", 9), (1, line, "x", 9), (2, f"{line}\nrest", None, 9), (2, f"other\n{line}", "y", 9), (None, f"{line}\nleft", "z", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, n_lines int").withColumn("keys", F.array("row"))
    cleaned = lines.drop_repeated_lines(docs)
    assert cleaned.columns == ["doc_id", "text", "row", "keys", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text, r.row or "", r.n_lines, r.n_dropped) for r in cleaned.collect()) == [
        (0, "left", "z", 2, 1), (1, "", "x", 1, 1), (1, "", "x", 1, 1), (2, f"other\n{line}", "y", 2, 0), (2, f"{line}\nrest", "", 2, 0)]
    unknown = spark.createDataFrame([(None, line)] * 4, "doc_id long, text string")
    assert {r.text for r in lines.drop_repeated_lines(unknown).collect()} == {line}
    assert lines.drop_repeated_lines(docs.where("false")).count() == 0


def test_small_filters_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(lines, "MOST_BITS", 1 << 13)
    rows = [(i, f"this is line number {i % 700} of many\nand number {i} stands alone") for i in range(3000)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == plain(rows)


def test_whole_table(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (n, dropped) for i, (_, n, dropped) in plain(rows).items()}
    assert {r.doc_id: (r.n_lines, r.n_dropped) for r in lines.line_report(spark, source).collect()} == want
    assert any(dropped for _, dropped in want.values())
