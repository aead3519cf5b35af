"""The operators with production parameters, over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.decontamination import benchmark_matches
from padron.llm.lm_scoring import score_texts
from padron.llm.merkle import dataset_manifest, folded, leaf_digest
from padron.llm.near_duplicates import near_duplicate_groups
from padron.llm.packing import pack_documents
from padron.llm.quality import judge_quality
from padron.llm.repeated_passages import remove_repeated_passages
from padron.llm.secret_scan import find_secrets
from padron.llm.text import stored
from padron.llm.token_files import read_token_files, write_token_files
from padron.llm.tokenizing import tokenizer_file
from padron.llm.toxicity import toxic_documents
from padron.llm.url_filter import UrlRule, judge_urls
from padron.llm.whitening import whiten_vectors
from padron.session import fresh_output_dir

URL_RULES = (
    UrlRule("org/", "allow"),
    UrlRule("example.org/es/", "block"),
    UrlRule("example.org/en/1", "block"),
    UrlRule("com/fr/", "allow"),
    UrlRule("com/de/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of at most 4,096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digests of the secrets in every document."""
    found = find_secrets(table(spark, data_dir, "documents"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and lists what the files hold."""
    path = fresh_output_dir(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page by its URL."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups all near-duplicate documents."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    return judge_quality(table(spark, data_dir, "documents"))


def _remainder(column: str) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for toxicity; a fifth of the labels is held out."""
    labels = table(spark, data_dir, "labels").where(_remainder("doc_id") != 0)
    found = toxic_documents(table(spark, data_dir, "documents"), labels)
    return found.select("doc_id", (_remainder("doc_id") == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document under a model of four fifths of them."""
    return score_texts(table(spark, data_dir, "documents"), _remainder("doc_id") == 1, tokenizer_file("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes passages of 50 words or more that an earlier document holds."""
    found = remove_repeated_passages(table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitens all embedding vectors along their four leading components."""
    found = whiten_vectors(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.element_at("explained", F.col("place") + 1).alias("explained"), "identity_error")


def documents_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proves every document's place in the table, and tests the proofs on altered texts.

    In about a third of the documents the letters A-Z are lower-cased; the proof
    of the stored document must then fail, unless there was no such letter.
    """
    docs = table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    rows = docs.select("doc_id", "lang", leaf_digest(*fields, F.col("text")).alias("stored_leaf"),
                       F.when(altered, leaf_digest(*fields, lowered)).alias("altered_leaf"))
    proven = dataset_manifest(rows, F.col("lang"), F.col("doc_id"), F.col("stored_leaf"))
    others = F.concat_ws("", F.transform("proof", lambda step: step["others"]))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(others, 256).alias("proof_sha256"),
        folded(F.coalesce("altered_leaf", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
