"""Judges URLs by rules and, where none fits, by boosted trees over lexical features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_BUCKETS = 1024
FEATURES = ("length", "host_length", "labels", "depth", "digit_ratio", "hyphens", "entropy", "parameters",
            "suffix_share", "ending_share")


@dataclass(frozen=True)
class UrlRule:
    """``place`` is a host and the beginning of a path, as in ``example.org/en/``."""

    place: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, start = self.place.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)


def url_parts(pages: DataFrame) -> DataFrame:
    """``page_id, url, host, path``; host and path are empty for a null URL or one without ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(coalesce(cast(url as string), ''), instr(url, '://') + 3)")).otherwise("")
    return pages.select("page_id", url.alias("url"), rest.alias("rest")).select(
        "page_id", "url",
        F.translate(F.regexp_extract("rest", r"^([^/?#]*)", 1), *_LOWER).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def _suffix() -> Column:
    """The bucket of the last two labels of the host."""
    return F.pmod(F.xxhash64(F.substring_index("host", ".", -2)), F.lit(_BUCKETS)).cast("int")


def _ending() -> Column:
    """The bucket of the file ending of the path, or of no ending."""
    return F.pmod(F.xxhash64(F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})$", 1)), F.lit(_BUCKETS)).cast("int")


def _shares(parts: DataFrame, bucket: Column) -> DataFrame:
    """The share of URLs in each bucket, as one row with at most 1,024 entries."""
    counts = parts.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("counts"), F.sum("n").alias("total"))


def lexical_features(parts: DataFrame) -> DataFrame:
    """``parts`` with ``features``: lengths, depth, digits, entropy, parameters and suffix statistics.

    How common a host's suffix and a path's ending are is counted over all
    rows, in hashed buckets so that the counts stay small.
    """
    suffix, ending = _shares(parts, _suffix()), _shares(parts, _ending())
    share = lambda counts, bucket: F.log10((F.coalesce(F.element_at(f"{counts}.counts", bucket), F.lit(0)) + 1) / (F.coalesce(F.col(f"{counts}.total"), F.lit(0)) + 1))
    letters = F.filter(F.split("url", ""), lambda c: c != "")
    size = F.greatest(F.length("url"), F.lit(1))
    entropy = F.aggregate(
        F.array_distinct(letters), F.lit(0.0),
        lambda total, c: total - ((F.length("url") - F.length(F.replace(F.col("url"), c, F.lit("")))) / size)
        * F.log2((F.length("url") - F.length(F.replace(F.col("url"), c, F.lit("")))) / size))
    count = lambda column, pattern: F.length(column) - F.length(F.regexp_replace(column, pattern, ""))
    known = (parts.crossJoin(F.broadcast(suffix.select(F.struct("counts", "total").alias("by_suffix"))))
             .crossJoin(F.broadcast(ending.select(F.struct("counts", "total").alias("by_ending")))))
    columns = {
        "length": F.length("url"), "host_length": F.length("host"), "labels": count("host", r"\."),
        "depth": count("path", "/"), "digit_ratio": count("url", "[0-9]") / size, "hyphens": count("host", "-"),
        "entropy": entropy, "parameters": count("url", "[&?=]"),
        "suffix_share": share("by_suffix", _suffix()), "ending_share": share("by_ending", _ending()),
    }
    assert tuple(columns) == FEATURES
    wide = known.select(*parts.columns, *(c.cast("double").alias(f"feature_{name}") for name, c in columns.items()))
    names = [f"feature_{name}" for name in FEATURES]
    return VectorAssembler(inputCols=names, outputCol="features").transform(wide).drop(*names)


def train_url_model(labelled: DataFrame, most_rows: int = 20_000, rounds: int = 10, depth: int = 4) -> GBTClassificationModel | None:
    """Boosted trees from ``features`` and ``label`` (1: block), or None without both labels.

    Fitted on a sample of about ``most_rows`` rows, chosen by a hash of the URL.
    """
    kinds = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return None
    share = min(1.0, most_rows / sum(kinds.values()))
    chosen = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000) + 1
    sample = labelled.where(chosen).select("features", F.col("label").cast("double"))
    return GBTClassifier(maxIter=rounds, maxDepth=depth, seed=7, maxBins=64).fit(sample)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], block_from: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_probability`` for every page.

    A rule fits its host and all subdomains if the path starts with the rule's;
    the longest one decides.  The URLs so judged are the labelled examples of a
    model that judges the others; without examples of both kinds it allows
    them.  A null URL or one without ``://`` has an empty host and path and is
    left to the model.  Repeated rows and null ids are kept.
    """
    parts = url_parts(pages)
    longest_first = sorted(rules, key=lambda r: -len(r.place))
    rule = decision = F.lit(None).cast("string")
    for r in reversed(longest_first):
        fits = r.fits(F.col("host"), F.col("path"))
        rule = F.when(fits, r.place).otherwise(rule)
        decision = F.when(fits, r.verdict).otherwise(decision)
    judged = lexical_features(parts.withColumns({"rule": rule, "decision": decision}))
    labelled = judged.where("decision is not null").withColumn("label", (F.col("decision") == "block").cast("int"))
    model = train_url_model(labelled)
    if model is None:
        scored = judged.withColumn("block_probability", F.lit(0.0))
    else:
        scored = model.transform(judged).withColumn("block_probability", vector_to_array("probability")[1])
    verdict = F.coalesce("decision", F.when(F.col("block_probability") >= block_from, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_probability")
