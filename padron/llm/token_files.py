"""Stores token ids as one long array with Elias-Fano coded document boundaries."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.llm.tokenizing import text_encoder

BLOCKS = "part int, first_id long, n_ids long, doc_ids array<long>, boundaries binary, ids binary"
DOCUMENTS = "part int, doc_id long, start long, n_tokens long, ids_crc32 long"
_HEAD = struct.Struct("<QQB")
_EVERY = 256


class Boundaries:
    """A non-decreasing list of offsets in about 2 + log2(last / count) bits each.

    Low bits are packed; high parts are a bit array with a one per offset.
    The place of every 256th one is kept (32 bits), so ``offset(i)`` reads a
    short stretch of bits.
    """

    def __init__(self, coded: bytes) -> None:
        self.count, self.last, self.low_bits = _HEAD.unpack_from(coded)
        at = _HEAD.size
        marks = -(-self.count // _EVERY)
        self.marks = np.frombuffer(coded, "<u4", marks, at)
        at += 4 * marks
        low = -(-self.count * self.low_bits // 8)
        self.low = np.frombuffer(coded, np.uint8, low, at)
        self.high = np.frombuffer(coded, np.uint8, offset=at + low)

    @staticmethod
    def encode(offsets: np.ndarray) -> bytes:
        offsets = np.asarray(offsets, np.int64)
        count, last = len(offsets), int(offsets[-1]) if len(offsets) else 0
        low_bits = max(0, (last // count).bit_length() - 1) if count else 0
        ones = (offsets >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        low = (offsets[:, None] >> np.arange(low_bits)) & 1
        parts = (ones[::_EVERY].astype("<u4"), np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                 np.packbits(high, bitorder="little"))
        return _HEAD.pack(count, last, low_bits) + b"".join(p.tobytes() for p in parts)

    def _low(self, i: np.ndarray) -> np.ndarray:
        bits = i[:, None] * self.low_bits + np.arange(self.low_bits)
        return (((self.low[bits >> 3] >> (bits & 7)) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def offset(self, i: int) -> int:
        """The i-th offset, without decoding the others."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        mark, rest = int(self.marks[i // _EVERY]), i % _EVERY
        byte, skip = mark >> 3, mark & 7
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 128], bitorder="little")[skip:])
            if rest < len(ones):
                high = byte * 8 + skip + int(ones[rest]) - i
                return (high << self.low_bits) + int(self._low(np.array([i]))[0])
            rest, byte, skip = rest - len(ones), byte + 128, 0

    def offsets(self) -> np.ndarray:
        """All offsets."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        i = np.arange(self.count)
        return ((ones - i) << self.low_bits) + self._low(i)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2, block_ids: int = 2_000_000) -> None:
    """Writes the ids of all texts, each with ``end_id`` after it, in ascending ``doc_id`` order.

    A file holds a range of documents as blocks of about ``block_ids`` ids
    (more only where one document is longer): the ids end to end, 16 bits each
    where the vocabulary allows it, and the coded ends of the documents.  Null
    ids come first, a null text is ``end_id`` alone, repeated rows are all kept.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4")
        width = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 65_536 else "<u4"
        part, first, size, doc_ids, texts = TaskContext.get().partitionId(), 0, 0, [], []

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(t) // np.dtype(width).itemsize for t in texts])
            row = {"part": part, "first_id": first, "n_ids": size, "doc_ids": doc_ids,
                   "boundaries": Boundaries.encode(ends), "ids": b"".join(texts)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema({
                "part": pa.int32(), "first_id": pa.int64(), "n_ids": pa.int64(),
                "doc_ids": pa.list_(pa.int64()), "boundaries": pa.binary(), "ids": pa.binary()}))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.concatenate([encoder.encode(text.as_py()), end])
                doc_ids.append(doc_id)
                texts.append(ids.astype(width).tobytes())
                size += len(ids)
                if size >= block_ids:
                    yield block()
                    first, size, doc_ids, texts = first + size, 0, [], []
        if doc_ids:
            yield block()

    ordered = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is taken
    over the ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = Boundaries(row["boundaries"]).offsets()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{len(row['ids']) // row['n_ids']}")
                crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts + row["first_id"]), pa.array(ends - starts), pa.array(crc, pa.int64())],
                    names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per file, so the running sum stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return blocks.mapInArrow(documents, DOCUMENTS).join(bases, "part").select(
        "doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")
