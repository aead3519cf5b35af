"""Log-probabilities of texts under a subword lattice learnt from a corpus."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.text import lower_words, stored
from padron.llm.tokenizing import byte_letters, text_encoder

END = b"\n"  # stands for the end of a text; no word holds it
_WORD_END = "</w>"


class PieceVocabulary:
    """The pieces of an existing byte-level tokenizer with word ends, as bytes."""

    def __init__(self, path: str) -> None:
        self.encoder, letters = text_encoder(path), byte_letters()
        self.pieces: dict[int, tuple[bytes, bool]] = {}
        for text, number in self.encoder.tokenizer.get_vocab(with_added_tokens=False).items():
            body = text.removesuffix(_WORD_END) or text
            self.pieces[number] = bytes(letters[c] for c in body), body != text
        self.distinct = {piece for piece, _ in self.pieces.values()} | {bytes([b]) for b in range(256)}

    def count(self, words: list[bytes]) -> np.ndarray:
        """How often the tokenizer cuts each piece, by its number, out of the words."""
        ids = self.encoder.encode(b" ".join(words).decode("utf-8", "replace"))
        return np.bincount(ids, minlength=max(self.pieces) + 1)


class Lattice:
    """Unigram scores of pieces inside and at the end of a word; together they sum to one."""

    def __init__(self, pieces: set[bytes], inner: dict[bytes, int], last: dict[bytes, int], smoothing: float = 0.1) -> None:
        total = sum(inner.values()) + sum(last.values()) + 2 * smoothing * len(pieces)
        self.inner = {p: math.log((inner.get(p, 0) + smoothing) / total) for p in pieces}
        self.last = {p: math.log((last.get(p, 0) + smoothing) / total) for p in pieces}
        self.longest = max(map(len, pieces))
        self.word, self.forward = b"", [0.0]

    def log_probability(self, word: bytes) -> float:
        """The natural log of the summed probability of all ways to cut the word into pieces.

        Sums for the beginning that it shares with the word before are kept, so
        sorted words take less work.
        """
        size, longest, forward = len(word), self.longest, self.forward
        shared = 0
        for one, other in zip(word[:-1], self.word[:-1]):
            if one != other:
                break
            shared += 1
        del forward[shared + 1 :]
        for end in range(shared + 1, size + 1):
            score = self.last if end == size else self.inner
            paths = [forward[start] + score[piece] for start in range(max(0, end - longest), end)
                     if (piece := word[start:end]) in score]
            best = max(paths)
            forward.append(best + math.log(sum([math.exp(p - best) for p in paths])) if len(paths) > 1 else best)
        self.word = word
        return forward[size]


def _word_counts(documents: DataFrame) -> DataFrame:
    """``word, n_train, n_all``, the end of each text included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train, rest = Counter(), Counter()

        def rows() -> pa.RecordBatch:
            words = list(train.keys() | rest.keys())
            known = [train[w] for w in words]
            both = [n + rest[w] for w, n in zip(words, known)]
            train.clear(), rest.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(known, pa.int64()), pa.array(both, pa.int64())],
                                              names=["word", "n_train", "n_all"])

        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"].to_pylist()):
                counts = rest if held_out else train
                counts.update(lower_words(text.as_py()))
                counts[END] += 1
                if len(train) + len(rest) > 400_000:
                    yield rows()
        yield rows()

    counted = documents.select("text", "held_out").mapInArrow(count, "word binary, n_train long, n_all long")
    return counted.groupBy("word").agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))


def _piece_counts(words: DataFrame, vocabulary: str) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """How many distinct training words hold each piece inside and at their end; at most two rows per piece.

    Distinct words count once each, as it is new words that the pieces have to explain.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, total = PieceVocabulary(vocabulary), 0
        for batch in batches:
            total = total + pieces.count(batch["word"].to_pylist())
        numbers = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(np.atleast_1d(total)[numbers])], names=["piece", "n"])

    known = words.where((F.col("n_train") > 0) & (F.col("word") != F.lit(END))).select("word")
    counts = known.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    found: tuple[dict[bytes, int], dict[bytes, int]] = ({}, {})
    pieces = PieceVocabulary(vocabulary).pieces
    for row in counts:
        if row["piece"] in pieces:
            piece, last = pieces[row["piece"]]
            found[last][piece] = row["n"]
    return found


def score_texts(documents: DataFrame, held_out: Column, vocabulary: str, common_words: int = 100_000) -> DataFrame:
    """Scores every text under a language model learnt from those not ``held_out``.

    A text is its lower-case words and one end.  A word's probability is its
    share of the training tokens, with the share of distinct words (Witten-Bell)
    left to a lattice: the sum over all ways to cut the word into pieces of the
    ``vocabulary``, an existing tokenizer file, with piece scores counted over
    the training texts.  So unseen words score by their parts.

    The ``common_words`` most frequent words are looked up in memory; all others
    are joined by word.  Returns ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score`` with log10 scores; ``base_score`` takes
    ``(count + 0.5) / (tokens + 0.5 * (distinct + 1))`` for each token.

    A null or empty text is one end.  Rows with a null ``doc_id`` are held out
    if ``held_out`` is null; repeated rows are scored and counted each.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col("text").cast("string"))
    counts = stored(_word_counts(texts), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.count(F.when(F.col("n_train") > 0, 1))).first()
    pieces, inner, last = PieceVocabulary(vocabulary).distinct, *_piece_counts(counts, vocabulary)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, inner, last)
        for batch in batches:
            with np.errstate(divide="ignore"):  # an unseen word has no share of its own
                known = np.log(batch["n_train"].to_numpy().astype(float))
            parts = np.fromiter(map(lattice.log_probability, batch["word"].to_pylist()), float, len(known))
            scores = (np.logaddexp(known, parts + math.log(distinct + 1)) - math.log(total + distinct + 1)) / math.log(10)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("word", "n_train", "n_all")), pa.array(scores, pa.float64())],
                                             names=["word", "n_train", "n_all", "score"])

    weighed = counts.sortWithinPartitions("word").mapInArrow(weigh, "word binary, n_train long, n_all long, score double")
    base = F.log10((F.col("n_train") + 0.5) / (total + 0.5 * (distinct + 1)))
    words = stored(weighed.select("word", (F.col("n_train") > 0).cast("long").alias("known"), base.alias("base"), "score", "n_all"), "word-scores")
    common = {bytes(r["word"]): (r["known"], r["base"], r["score"])
              for r in words.orderBy(F.desc("n_all"), "word").limit(common_words).select("word", "known", "base", "score").collect()}
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        place = {word: i for i, word in enumerate(found)}
        values = np.array([*found.values(), (0, 0.0, 0.0)], float)
        for batch in batches:
            sizes, sums, rare = [], [], []
            for text in batch["text"]:
                own = lower_words(text.as_py())
                own.append(END)
                at = np.fromiter(map(place.get, own, repeat(-1)), np.int64, len(own))
                sizes.append(len(own))
                sums.append(values[at].sum(axis=0))
                rare.append([own[i] for i in np.flatnonzero(at < 0)])
            sums = np.array(sums).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(sizes, pa.int64()), pa.array(sums[:, 0].astype(np.int64)),
                 pa.array(sums[:, 1]), pa.array(sums[:, 2]), pa.array(rare, pa.list_(pa.binary()))],
                names=["doc_id", "held_out", "n_tokens", "known", "base", "score", "rare"])

    scored = stored(texts.mapInArrow(
        read, "doc_id long, held_out boolean, n_tokens long, known long, base double, score double, rare array<binary>"), "scored")
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.explode("rare").alias("word")).join(words.drop("n_all"), "word")
    rare = rare.groupBy("row").agg(*(F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "score")))
    both = lambda c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", both("known").alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), both("score").alias("score"))
