"""Prepares a training corpus: filters, deduplicates, cleans and packs documents.

Each stage takes the documents that the one before it kept, decides about all
of them and returns the documents to keep; the last one returns the packed
sequences.  ``run`` applies all stages to a folder's ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.decontamination import benchmark_matches
from padron.llm.near_duplicates import near_duplicate_groups
from padron.llm.packing import pack_documents
from padron.llm.quality import judge_quality
from padron.llm.secret_scan import redact
from padron.llm.text import stored
from padron.llm.tokenizing import tokenizer_file


def row_key() -> Column:
    """A row's id and text in 64 bits, so that rows with null or repeated ids are told apart."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``row_key`` is not among the rejected ones; all columns are kept."""
    return docs.join(rejected.select(F.col("doc_id").alias("rejected")).distinct(), row_key() == F.col("rejected"), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules or are outliers."""
    return without(docs, judge_quality(docs.withColumn("doc_id", row_key())).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, and one of several equal rows."""
    groups = near_duplicate_groups(docs).select(F.xxhash64("doc_id", "text_key").alias("doc_id"), "kept")
    groups = stored(groups, "groups")
    kept = without(docs, groups.where("not kept"))
    if groups.where("kept").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.withColumn("row_key", row_key()).dropDuplicates(["row_key"]).drop("row_key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table."""
    return without(docs, benchmark_matches(docs.withColumn("doc_id", row_key()), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark; all documents stay."""
    return redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of at most 4,096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each one's result written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
