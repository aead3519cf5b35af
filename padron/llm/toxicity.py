"""Scores documents for toxic passages found as maximum-scoring segments."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.text import plain_words, stored


FOLDS = 5
#: Least share of the highest log-odds and least z-score of a toxic word, to choose from.
CUTS = [(share, z) for share in (0.5, 0.6, 0.7, 0.8, 0.9) for z in (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)]


def _class_counts(labelled: DataFrame) -> DataFrame:
    """``fold, word, toxic, clean``: the labelled documents of each fold and kind that hold a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            keys = list({(fold, word) for fold, _, word in held})
            columns = [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.binary())]
            columns += [pa.array([held[fold, kind, word] for fold, word in keys], pa.int64()) for kind in (1, 0)]
            return pa.RecordBatch.from_arrays(columns, names=["fold", "word", "toxic", "clean"])

        for batch in batches:
            for text, toxic, fold in zip(batch["text"], batch["toxic"].to_pylist(), batch["fold"].to_pylist()):
                held.update((fold, toxic, word) for word in set(plain_words(text.as_py())))
                if len(held) > 300_000:
                    yield rows()
                    held.clear()
        yield rows()

    counts = labelled.select("text", "toxic", "fold").mapInArrow(count, "fold int, word binary, toxic long, clean long")
    return counts.groupBy("fold", "word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


class _Words:
    """Words with their log-odds, z-scores and counts, from which each pair of cuts takes a lexicon."""

    def __init__(self, counts: DataFrame) -> None:
        toxic, clean = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0))).first()
        self.toxic, self.clean, self.rows = toxic, clean, []
        if not toxic or not clean:
            return
        prior = F.lit(float(toxic)) * (F.col("toxic") + F.col("clean")) / (toxic + clean)
        here, there = F.col("toxic") + prior, F.col("clean") + prior
        odds = F.log(here / (2.0 * toxic - here)) - F.log(there / (float(clean) + toxic - there))
        scored = counts.select("word", "toxic", "clean", odds.alias("odds"), (odds / F.sqrt(1 / here + 1 / there)).alias("z"))
        share = toxic / (toxic + clean)
        self.most = math.log((1 + share) / (2 * share**2))
        least = min(c[0] for c in CUTS) * self.most, min(c[1] for c in CUTS)
        found = scored.where((F.col("odds") >= least[0]) & (F.col("z") >= least[1])).collect()
        self.rows = [(bytes(r["word"]), r["toxic"], r["clean"], r["odds"], r["z"]) for r in found]

    def lexicon(self, least_share: float, least_z: float) -> tuple[dict[bytes, float], float]:
        if not self.toxic or not self.clean:
            return {}, 0.0
        found = [r for r in self.rows if r[3] >= least_share * self.most and r[4] >= least_z]
        in_toxic, in_clean = sum(r[1] for r in found), sum(r[2] for r in found)
        known = in_toxic < self.toxic and in_clean < self.clean
        other = math.log((1 - in_toxic / self.toxic) / (1 - in_clean / self.clean)) if known else -1.0
        return {r[0]: r[3] for r in found}, min(other, -1e-3)


def _best_cuts(labelled: DataFrame, counts: DataFrame) -> tuple[float, float]:
    """The cuts whose lexicons, learnt without a fold, judge the documents of that fold best."""
    learnt = []
    for fold in range(FOLDS):
        others = counts.where(F.col("fold") != fold).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        words = _Words(others)
        learnt.append([words.lexicon(*cuts) for cuts in CUTS])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrong, loss = [0] * len(CUTS), [0.0] * len(CUTS)
        for batch in batches:
            for text, toxic, fold in zip(batch["text"], batch["toxic"].to_pylist(), batch["fold"].to_pylist()):
                words = plain_words(text.as_py())
                for i, (lexicon, other) in enumerate(learnt[fold]):
                    score = toxicity(words, lexicon, other)[0]
                    wrong[i] += (score >= 0.5) != toxic
                    loss[i] -= math.log(max(score if toxic else 1 - score, 1e-9))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(CUTS)), pa.int32()), pa.array(wrong, pa.int64()), pa.array(loss, pa.float64())], names=["cuts", "wrong", "loss"])

    judged = labelled.select("text", "toxic", "fold").mapInArrow(judge, "cuts int, wrong long, loss double")
    sums = judged.groupBy("cuts").agg(F.sum("wrong").alias("wrong"), F.sum("loss").alias("loss")).collect()
    return CUTS[min(sums, key=lambda r: (r["wrong"], round(r["loss"], 6), r["cuts"]))["cuts"]] if sums else CUTS[0]


def toxic_lexicon(documents: DataFrame, labels: DataFrame, most_labels: int = 200_000) -> tuple[dict[bytes, float], float]:
    """Words far likelier in toxic documents with their log-odds, and the score of any other word.

    Log-odds are taken with a Dirichlet prior in proportion to the words'
    overall use and as heavy as the toxic documents themselves, so a rare word
    needs evidence.  How much is chosen by cross-validation within the labels:
    a least z-score, and a least share of the log-odds of a word that no clean
    document holds.  ``labels`` (``doc_id``, ``toxic`` 0 or 1) is thinned to
    about ``most_labels`` rows by a hash of the id, which bounds the lexicon;
    null labels are left out.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most_labels / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    known = known.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).cast("int"))
    labelled = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(known), "doc_id")
    counts = stored(_class_counts(labelled), "toxic-words")
    words = _Words(counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    if not words.toxic or not words.clean:
        return {}, 0.0
    return words.lexicon(*_best_cuts(labelled, counts))


def maximal_segments(hits: list[tuple[int, float]], other: float) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first place, last place) in linear time.

    ``hits`` are the places and scores of the words above zero, in order; each
    word between them scores ``other``, which is below zero.
    """
    found: list[tuple[float, float, int, int, int]] = []  # total before, total after, first, last, earlier one with a lower start
    gained = 0.0
    for count, (place, score) in enumerate(hits):
        low = gained + other * (place - count)
        gained += score
        high, first = gained + other * (place - count), place
        while True:
            earlier = len(found) - 1
            while earlier >= 0 and found[earlier][0] >= low:
                earlier = found[earlier][4]
            if earlier < 0 or found[earlier][1] >= high:
                found.append((low, high, first, place, earlier))
                break
            low, first = found[earlier][0], found[earlier][2]
            del found[earlier:]
    return [(high - low, first, last) for low, high, first, last, _ in found]


def toxicity(words: list[bytes], lexicon: dict[bytes, float], other: float) -> tuple[float, list[tuple[float, int, int]]]:
    """The chance, 0 to 1, that the words hold more than chance segments, and the significant ones.

    In ordinary text about ``e = n * exp(-s)`` segments of n words reach the
    score s (extreme-value law of log-likelihood scores); the chance is
    ``1 / (1 + e)``.  The excess of every significant segment adds up.
    """
    size = math.log(len(words) + 2)
    segments = maximal_segments([(i, lexicon[w]) for i, w in enumerate(words) if w in lexicon], other)
    significant = [s for s in segments if s[0] > size]
    excess = sum(s[0] - size for s in significant) if significant else max((s[0] for s in segments), default=0.0) - size
    return 1 / (1 + math.exp(min(-excess, 700.0))), significant


def toxic_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, passages`` for every document, learnt from ``labels`` (``doc_id, toxic``).

    ``passages`` lists each significant toxic passage as first and last word
    and its score.  A null or empty text, and any text if the labels lack one
    of the kinds, scores as text without toxic words.  Repeated rows and null
    ids are scored like any other.
    """
    lexicon, other = toxic_lexicon(documents, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passage = pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64(), "score": pa.float64()}))
        for batch in batches:
            found = [toxicity(plain_words(text.as_py()), lexicon, other) for text in batch["text"]]
            passages = [[{"first": a, "last": b, "score": s} for s, a, b in own] for _, own in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.float64()), pa.array(passages, passage)],
                names=["doc_id", "score", "passages"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, passages array<struct<first:long,last:long,score:double>>")
