"""The corpus pipeline: what each stage keeps, judged on its own input."""

from __future__ import annotations

import corpus_pipeline
from kerbside.llm import decontaminate, language, simhash


def test_stages_take_effect(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns = docs.columns
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, source).write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        if name != "tokens":
            assert kept.columns == columns
        if name == "language":
            want = {r.doc_id for r in language.identify_languages(docs).collect() if r.lang_pred != "und"}
        elif name == "near_duplicates":
            want = {r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
        elif name == "benchmark":
            found = decontaminate.find_benchmark_text(docs, spark.read.parquet(f"{source}/benchmark.parquet"))
            want = {r.doc_id for r in decontaminate.judge(found).collect() if not r.contaminated}
        else:
            want = None
        if want is not None:
            assert ids(kept) == want and kept.count() == len(want) > 500
        else:
            assert ids(kept) <= ids(docs) and kept.count() > 500
        docs = kept


def test_texts_that_share_an_id_or_have_none_all_stay(spark):
    texts = ["north wind over the old harbour wall", "seven green bottles stand in a row", "nobody reads the fine print at night"]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, None), (2, texts[0]), (1, texts[0]), (None, texts[2])]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(0, ""), (0, texts[2]), (1, texts[0]), (1, texts[1])])


def test_pipeline_on_odd_rows(spark, tmp_path):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "the same words here", None, "a", 1), (4, "the same words here", "en", None, 1),
            (5, "12 34", "en", "b", 1), (6, "long " * 30_000, "en", "b", 1), (7, "one two three four", "en", "b", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "one two three four")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {3, 6}
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(str(tmp_path / "none" / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
