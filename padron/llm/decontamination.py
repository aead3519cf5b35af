"""Finds benchmark items inside training documents with a block-max BM25 index."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.text import plain_words

_SENTENCE = re.compile(r"(?<=[.?!])\s+|\n+")
MATCHES = "doc_id long, item_id long, score double, question_share double, answer_share double, first_word long"


def question_and_answer(text: str | None) -> tuple[list[bytes], list[bytes]]:
    """The words of an item's last sentence with words, and those before; one sentence is both."""
    parts = [words for part in _SENTENCE.split(text or "") if (words := plain_words(part))]
    if not parts:
        return [], []
    question = [w for part in parts[:-1] for w in part]
    return question or parts[-1], parts[-1]


def overlap(wanted: list[bytes], text: list[bytes], width: int = 5) -> float:
    """The share of the wanted word shingles that the text holds; short sequences count whole."""
    width = min(width, len(wanted))
    held = set(zip(*(text[i:] for i in range(width))))
    shingles = set(zip(*(wanted[i:] for i in range(width))))
    return len(shingles & held) / len(shingles) if shingles else 0.0


class BlockMaxIndex:
    """An inverted index of items whose scores are shares of an item's own BM25 score.

    An item's terms add up to one, so a threshold means the same for short and
    long items.  Items lie in at most ``blocks`` blocks; each term keeps its
    largest score per block.
    """

    def __init__(self, items: list[tuple[int, str | None]], blocks: int = 64, k: float = 1.2, b: float = 0.75) -> None:
        self.items = [(item_id, *question_and_answer(text), plain_words(text)) for item_id, text in items]
        self.items = [item for item in self.items if item[3]]
        self.longest = max((len(item[3]) for item in self.items), default=1)
        held = Counter(w for item in self.items for w in set(item[3]))
        mean = sum(len(item[3]) for item in self.items) / max(1, len(self.items))
        self.per_block = max(1, math.ceil(len(self.items) / blocks))
        self.terms = {w: i for i, w in enumerate(sorted(held))}
        self.most = np.zeros((len(self.terms), math.ceil(len(self.items) / self.per_block)), np.float32)
        self.postings: dict[int, dict[int, list[tuple[int, float]]]] = defaultdict(dict)
        for at, (_, _, _, words) in enumerate(self.items):
            block, scores = at // self.per_block, {}
            for word, n in Counter(words).items():
                rarity = math.log(1 + (len(self.items) - held[word] + 0.5) / (held[word] + 0.5))
                scores[word] = rarity * n * (k + 1) / (n + k * (1 - b + b * len(words) / mean))
            total = sum(scores.values())
            for word, score in scores.items():
                term = self.terms[word]
                self.postings[block].setdefault(term, []).append((at, score / total))
                self.most[term, block] = max(self.most[term, block], score / total * 1.0001)

    def above(self, terms: set[int], block: int, least: float) -> list[tuple[int, float]]:
        """All items of a block that score at least ``least``, by weak-AND pivoting."""
        lists = [[postings[t], 0, float(self.most[t, block])] for t in terms if t in (postings := self.postings[block])]
        found = []
        while True:
            lists = sorted((c for c in lists if c[1] < len(c[0])), key=lambda c: c[0][c[1]][0])
            bound, pivot = 0.0, None
            for cursor in lists:
                bound += cursor[2]
                if bound >= least:
                    pivot = cursor[0][cursor[1]][0]
                    break
            if pivot is None:
                return found
            if lists[0][0][lists[0][1]][0] == pivot:
                score = 0.0
                for cursor in lists:
                    if cursor[0][cursor[1]][0] == pivot:
                        score += cursor[0][cursor[1]][1]
                        cursor[1] += 1
                if score >= least:
                    found.append((pivot, score))
            else:
                for cursor in lists:
                    while cursor[1] < len(cursor[0]) and cursor[0][cursor[1]][0] < pivot:
                        cursor[1] += 1

    def search(self, words: list[bytes], least: float) -> Iterator[tuple[int, float, int, int]]:
        """(item, score, first word, last word) for every passage and item at or above ``least``.

        Passages are two neighbouring cells as long as the longest item, so
        each place where an item may stand lies within one.  A block is opened
        only if its terms' largest scores can reach ``least`` in the passage.
        """
        known = np.fromiter((self.terms.get(w, -1) for w in words), np.int64, len(words))
        places = np.flatnonzero(known >= 0)
        if not len(places):
            return
        size = len(self.terms)
        distinct = np.unique(places // self.longest * size + known[places])
        cells, starts = np.unique(distinct // size, return_index=True)
        bounds = np.zeros((int(cells[-1]) + 2, self.most.shape[1]), np.float32)
        bounds[cells] = np.add.reduceat(self.most[distinct % size], starts, axis=0)
        for cell, block in zip(*np.nonzero(bounds[:-1] + bounds[1:] >= least)):
            first, last = int(cell) * self.longest, (int(cell) + 2) * self.longest
            terms = set(known[first:last].tolist())
            for item, score in self.above(terms, int(block), least):
                yield item, score, first, last


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, least_score: float = 0.6, least_overlap: float = 0.5, items_per_pass: int = 20_000
) -> DataFrame:
    """Every document and benchmark item (``item_id``, ``text``) that it holds.

    Each passage of a document is a query; items that reach ``least_score`` of
    their own BM25 score are kept if the passage holds at least
    ``least_overlap`` of the five-word shingles of both the question and the
    answer (the last sentence).  The best passage of each document and item is
    returned as ``doc_id, item_id, score, question_share, answer_share,
    first_word``.

    The index of at most about ``items_per_pass`` items is sent to the workers; a
    larger benchmark takes several passes over the documents.  Null or empty
    texts match nothing.  Repeated rows of an id give one match per item, null
    ids are taken as one document.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    passes = max(1, math.ceil(items.count() / items_per_pass))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).orderBy("item_id", "text").collect()
        matches = texts.mapInArrow(_matcher([tuple(r) for r in rows], least_score, least_overlap), MATCHES)
        found = matches if found is None else found.union(matches)
    best = F.max_by(F.struct("score", "question_share", "answer_share", "first_word"), F.struct("score", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _matcher(items: list[tuple[int, str | None]], least_score: float, least_overlap: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BlockMaxIndex(items)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = plain_words(text.as_py())
                for at, score, first, last in index.search(words, least_score):
                    item_id, question, answer, _ = index.items[at]
                    shares = [overlap(part, words[first:last]) for part in (question, answer)]
                    if min(shares) >= least_overlap:
                        rows.append((doc_id, item_id, score, *shares, first))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, kinds)],
                names=["doc_id", "item_id", "score", "question_share", "answer_share", "first_word"])

    return match
