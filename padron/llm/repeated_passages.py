"""Removes passages that an earlier document already holds.

Documents are parsed as in relative Lempel-Ziv coding: greedily, into factors
copied from reference text that is indexed by content.  A reference block is a
stretch of text between places that the text itself marks, so equal passages are cut
into equal blocks wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.text import joined_evenly, raw_words, stored

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
BLOCKS = "doc_id long, text_key long, mark long, block long, start int, count int"
WINDOWS = "doc_id long, text_key long, mark long, window long, start int"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` values."""
    count = len(hashes) - width + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, len(hashes)), dtype=np.uint64)])
    return _mixed((sums[width:] - sums[:count]) * _powers(_INVERSE, count))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def reference_blocks(text: str | None, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``windows, starts, marks, blocks`` of a text.

    ``windows`` are the hashes of all runs of ``window`` words.  Each has a mark,
    the smallest hash of its runs of ``gram`` words, and neighbours with the
    same mark form a block: ``starts`` are the blocks' first windows and ``blocks``
    the hashes of their content.
    """
    words = raw_words(text)
    if len(words) < window:
        return (np.empty(0, np.uint64),) * 4
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    windows, marks = rolling(hashes, window), _least(rolling(hashes, gram), window - gram + 1)
    starts = np.concatenate([[0], np.flatnonzero(marks[1:] != marks[:-1]) + 1])
    sums = np.add.reduceat(windows * _powers(_BASE, len(windows)), starts)
    lengths = np.diff(np.append(starts, len(windows))).astype(np.uint64)
    return windows, starts, marks[starts], _mixed(sums * _powers(_INVERSE, len(windows))[starts] + lengths)


def _batched(pieces: Iterator[tuple], names: list[str], least: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The rows of many small pieces; a piece has a document's id and key, which are repeated, and its columns."""

    def joined() -> pa.RecordBatch:
        sizes = [len(piece[2]) for piece in held]
        columns = [np.repeat([piece[i] for piece in held], sizes) for i in (0, 1)]
        columns += [np.concatenate([piece[i] for piece in held]) for i in range(2, len(names))]
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names=names)

    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece[2])
        if size >= least:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def _indexed(texts: DataFrame, window: int, gram: int) -> DataFrame:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, key, text in zip(*(batch[name] for name in ("doc_id", "text_key", "text"))):
                windows, starts, marks, found = reference_blocks(text.as_py(), window, gram)
                counts = np.diff(np.append(starts, len(windows)))
                yield doc_id.as_py(), key.as_py(), marks, found, starts.astype(np.int32), counts.astype(np.int32)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(pieces(batches), ["doc_id", "text_key", "mark", "block", "start", "count"])

    return texts.where("doc_id is not null").select("doc_id", "text_key", "text").mapInArrow(blocks, BLOCKS)


def _opened(texts: DataFrame, factors: DataFrame, window: int, gram: int) -> DataFrame:
    """The single windows of the texts' ``open`` blocks."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, key, text, wanted in zip(*(batch[name] for name in ("doc_id", "text_key", "text", "open"))):
                found, starts, marks, _ = reference_blocks(text.as_py(), window, gram)
                counts = np.diff(np.append(starts, len(found)))
                chosen = np.repeat(np.isin(starts, wanted.values.to_numpy()), counts)
                yield doc_id.as_py(), key.as_py(), np.repeat(marks, counts)[chosen], found[chosen], np.flatnonzero(chosen).astype(np.int32)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(pieces(batches), ["doc_id", "text_key", "mark", "window", "start"])

    wanted = factors.where(F.size("open") > 0).select("doc_id", "text_key", "open")
    return texts.join(wanted, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "open").mapInArrow(windows, WINDOWS)


def _copied_ranges(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """``doc_id, text_key, ranges``: runs of windows that also stand in a document with a smaller id."""
    blocks = stored(_indexed(texts, window, gram), "blocks")
    first = [F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("n")]
    index = stored(blocks.groupBy("mark", "block").agg(*first), "index")
    # A window can only recur where its mark does, and outside equal blocks only if the mark has several.
    marks = index.groupBy("mark").agg(F.min("first_id").alias("a"), F.max("last_id").alias("b"), F.count(F.lit(1)).alias("m"))
    marks = stored(marks.where("a < b").drop("a", "b"), "marks")
    index = stored(joined_evenly(index, marks, ["mark"], "m").drop("last_id"), "index")
    # A factor is copied from the first document that holds the block.  Where factors end, and
    # in blocks that no earlier document holds as a whole, single windows are looked up.
    listed = lambda condition, value: F.collect_list(F.when(F.expr(condition), value)).alias
    factors = joined_evenly(blocks, index, ["mark", "block"], "n").where("doc_id > first_id or m > 1").groupBy("doc_id", "text_key").agg(
        listed("doc_id > first_id", F.struct("start", "count"))("copied"), listed("doc_id = first_id", F.col("start"))("open"))
    factors = stored(factors, "factors")
    windows = stored(_opened(texts, factors, window, gram), "windows")
    known = stored(windows.groupBy("mark", "window").agg(*first).where("first_id < last_id").drop("last_id"), "known")
    single = joined_evenly(windows, known, ["mark", "window"], "n").where("doc_id > first_id")
    single = single.select("doc_id", "text_key", F.array(F.struct("start", F.lit(1).alias("count"))).alias("copied"))
    every = factors.select("doc_id", "text_key", "copied").union(single)
    return every.groupBy("doc_id", "text_key").agg(F.array_sort(F.flatten(F.collect_list("copied"))).alias("ranges"))


def remove_repeated_passages(documents: DataFrame, window: int = 50, gram: int = 12) -> DataFrame:
    """``doc_id, n_words, removed, kept_text`` for every row of ``documents``.

    A word is removed if it lies in a run of ``window`` words that also starts in
    a document with a smaller ``doc_id``, as the texts were given.  ``removed``
    lists the spans (first word, end exclusive) and ``kept_text`` has the other
    words, joined by single blanks.

    Null, empty and short texts lose nothing.  Rows without an id neither lose
    words nor take any from others, and rows with the same id take none from each
    other.  Further columns are ignored; an empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    ranges = _copied_ranges(texts, window, gram)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, kept = [], [], []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                words = raw_words(text.as_py())
                found: list[list[int]] = []
                if ranges.is_valid:
                    starts, sizes = (ranges.values.field(i).to_numpy().tolist() for i in (0, 1))
                    for start, size in zip(starts, sizes):
                        if found and start <= found[-1][1]:
                            found[-1][1] = max(found[-1][1], start + size + window - 1)
                        else:
                            found.append([start, start + size + window - 1])
                counts.append(len(words))
                spans.append([{"start": a, "stop": b} for a, b in found])
                for a, b in reversed(found):
                    del words[a:b]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "removed", "kept_text"])

    joined = texts.join(ranges, ["doc_id", "text_key"], "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(cut, "doc_id long, n_words long, removed array<struct<start:long,stop:long>>, kept_text string")
