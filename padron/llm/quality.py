"""Rejects low-quality documents by fixed rules and as robust multivariate outliers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.text import raw_words, stored, with_small

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Spread below which a statistic's differences say nothing, in the order of ``_vector``.
NOISE = (0.5, 0.1, 0.03, 1.0, 0.15)
_SIZE = len(NOISE)
_CONTINUED_OR_BLANK = bytes([*range(0x80, 0xC0), 32, 9, 10, 11, 12, 13])
# Scales the covariance of the nearest 75% of five-dimensional normal data to that of all:
# 0.75 / P(chi-square with 7 degrees < 6.63).
_KEPT, _CONSISTENCY = 0.75, 1.41


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """``COUNTS`` of a text: words, their characters, symbols, repeated lines, repeated words."""
    data, words = (text or "").encode("utf-8", "replace"), raw_words(text)
    characters = len(data.translate(None, _CONTINUED_OR_BLANK))
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated, windows = 0, len(words) - 2
    if windows > 1:
        code = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        a, b, c = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
        code = (code[:-2] ^ (code[:-2] >> np.uint64(31))) * a + code[1:-1] * b + code[2:] * c
        order = np.argsort(code)
        same = code[order[1:]] == code[order[:-1]]
        if same.any():
            twice = np.zeros(len(words), bool)
            for shift in range(3):
                twice[order[1:][same] + shift] = twice[order[:-1][same] + shift] = True
            repeated = int(twice.sum())
    return len(words), characters, symbols, len(lines) - len(set(lines)), repeated


def count_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the ``COUNTS`` of every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(text.as_py()) for text in batch["text"]], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], batch["source"], *(pa.array(c) for c in rows.T)],
                names=["doc_id", "lang", "source", *COUNTS])

    text = documents.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("lang", "source", "text")))
    return text.mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def _vector() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [F.log1p("n_words"), F.log(F.greatest("word_chars", F.lit(1)) / words), F.log1p(F.col("n_symbols") / words),
            F.log1p("n_dup_lines"), F.col("n_repeat_words") / words]


def _distance() -> Column:
    """The squared Mahalanobis distance of x0.. from ``center`` under ``precision``."""
    away = [F.col(f"x{i}") - F.col("center")[i] for i in range(_SIZE)]
    return sum(F.col("precision")[i * _SIZE + j] * away[i] * away[j] for i in range(_SIZE) for j in range(_SIZE))


def robust_estimates(vectors: DataFrame, steps: int = 3) -> DataFrame:
    """``stratum, center, precision``: minimum-covariance-determinant estimates of x0..x4.

    Starts from medians and quartiles.  Each step takes the three quarters of a
    stratum's rows that lie nearest to the last estimate and computes their
    mean and covariance, which never raises the determinant.
    """
    schema = "stratum string, center array<double>, precision array<double>"
    noise = np.diag(np.square(NOISE))

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            quartiles = [np.array(rows[f"q{i}"].tolist()).reshape(-1, 3) for i in range(_SIZE)]
            spread = [((q[:, 2] - q[:, 0]) / 1.35) ** 2 + noise[i, i] for i, q in enumerate(quartiles)]
            yield pd.DataFrame({
                "stratum": rows["stratum"], "center": list(np.stack([q[:, 1] for q in quartiles], axis=1)),
                "precision": [np.diag(1 / s).ravel() for s in np.stack(spread, axis=1)]})

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            centers, inverted = [], []
            for _, row in rows.iterrows():
                center = np.array([row[f"m{i}"] for i in range(_SIZE)])
                squares = np.array([[row[f"p{min(i, j)}{max(i, j)}"] for j in range(_SIZE)] for i in range(_SIZE)])
                centers.append(center)
                inverted.append(np.linalg.inv((squares - np.outer(center, center)) * _CONSISTENCY + noise).ravel())
            yield pd.DataFrame({"stratum": rows["stratum"], "center": centers, "precision": inverted})

    quartiles = [F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(_SIZE)]
    estimates = stored(vectors.groupBy("stratum").agg(*quartiles).mapInPandas(first, schema), "estimates")
    for _ in range(steps):
        placed = with_small(vectors, estimates, "stratum").withColumn("distance", _distance())
        reach = placed.groupBy("stratum").agg(F.percentile_approx("distance", _KEPT, 1000).alias("reach"))
        near = with_small(placed, stored(reach, "reach"), "stratum").where("distance <= reach")
        moments = [F.avg(f"x{i}").alias(f"m{i}") for i in range(_SIZE)]
        moments += [F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i in range(_SIZE) for j in range(i, _SIZE)]
        estimates = stored(near.groupBy("stratum").agg(*moments).mapInPandas(invert, schema), "estimates")
    return estimates


def judge_quality(documents: DataFrame, cutoff: float = 50.0, least_rows: int = 100) -> DataFrame:
    """``doc_id``, the ``COUNTS``, ``base_failed`` and ``kept`` for every document.

    ``base_failed``: fewer than 50 words, or over half of them in three-word
    windows that the text repeats.  Other documents are kept unless the squared
    Mahalanobis distance of their statistics (length, word length, symbols,
    repeated lines and words) exceeds ``cutoff``, by estimates per language and
    source over all documents that pass; groups with fewer than ``least_rows``
    documents are taken together.

    A null text has no words and fails.  Null languages and sources are values
    of their own; repeated rows and null ids are judged like any other.
    """
    counts = stored(count_texts(documents), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed).withColumn("stratum", F.to_json(F.struct("lang", "source")))
    passed = counts.where("not base_failed")
    sizes = stored(passed.groupBy("stratum").agg(F.count(F.lit(1)).alias("size")), "strata")
    own = with_small(passed, sizes, "stratum").withColumn(
        "stratum", F.when(F.col("size") >= least_rows, F.col("stratum")).otherwise("rest"))
    vectors = stored(own.select("doc_id", *COUNTS, "stratum", *(x.cast("double").alias(f"x{i}") for i, x in enumerate(_vector()))), "text-vectors")
    judged = with_small(vectors, robust_estimates(vectors), "stratum").withColumn("distance", _distance())
    columns = ["doc_id", *COUNTS, "base_failed", "kept", "distance"]
    judged = judged.withColumns({"base_failed": F.lit(False), "kept": F.col("distance") <= cutoff}).select(columns)
    rejected = counts.where("base_failed").withColumns({"kept": F.lit(False), "distance": F.lit(None).cast("double")})
    return judged.union(rejected.select(columns))
