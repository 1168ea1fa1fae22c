"""Corpus preparation, stage by stage: from crawled documents to token files.

Each stage takes (spark, docs, source_dir) and returns a DataFrame. All but the last return
the columns of ``documents``. ``run`` writes every stage's result as Parquet and hands it
to the next stage from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import decontaminate, language, mixing, simhash, tokens
from kerbside.session import scratch_dir


def _packed(docs: DataFrame) -> DataFrame:
    """Documents with all but doc_id and text in one column, so that no name can clash with a result."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*rest).alias("rest"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*(c if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in a missing ``lang``."""
    packed = _packed(docs)
    found = language.identify_languages(packed, docs, packed.columns).where(F.col("lang_pred") != language.UNDETERMINED)
    filled = F.coalesce(F.col("rest.lang"), "lang_pred")
    return _unpacked(found.withColumn("rest", F.col("rest").withField("lang", filled)), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, the first by doc_id.

    Rows are told apart by doc_id and text, so texts that share a doc_id, or have none, are judged each on its own.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = simhash.near_duplicate_groups(docs.select(row.alias("doc_id"), "text"), words=3, distance=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row).join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    benchmark, packed = spark.read.parquet(f"{source_dir}/benchmark.parquet"), _packed(docs)
    judged = decontaminate.judge(decontaminate.find_benchmark_text(packed, benchmark, carry=packed.columns))
    return _unpacked(judged.where(~F.col("contaminated")), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or thin out the sources until they meet their target weights."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the token files; returns each document's place, length and checksum."""
    return tokens.tokenised(docs, tokens.default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_text),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a source folder."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
