"""Packs tokenized documents into training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.text import stored
from padron.llm.tokenizing import text_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold.

    ``attention`` bounds the sum of squared piece lengths, the cost of
    attention that stays inside documents.  The defaults let tokens alone
    decide; ``weights`` say how much free room of each kind counts when
    sequences are compared.
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.05, 0.2)


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int, longest: int) -> DataFrame:
    """One row per piece: a document's ids and ``end_id``, cut only if longer than ``longest``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.concatenate([encoder.encode(text.as_py()), end])
                for piece, start in enumerate(range(0, len(ids), longest)):
                    part = ids[start : start + longest]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: Capacity, by: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, given longest first.

    A piece goes to the open sequence that has room of every kind and, by
    ``norm``, would keep the least weighted free room or, by ``dot``, has the
    free room most like the piece's needs.  It opens a new one if none has room.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)[:, None]
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / full[:, None]
    room = np.ones((3, len(lengths)))
    names = np.zeros(len(lengths), np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled = np.zeros(len(lengths), np.int64)
    least = needs.min(axis=1, initial=1.0)[:, None] - 1e-12
    used = opened = 0
    for i in range(len(lengths)):
        need = needs[:, i : i + 1]
        free = room[:, :used]
        fits = np.flatnonzero((free >= need - 1e-12).all(axis=0))
        if len(fits):
            left = free[:, fits]
            worth = -(weights * (left - need) ** 2).sum(axis=0) if by == "norm" else (weights * left * need).sum(axis=0)
            at = fits[np.argmax(worth)]
        else:
            if used > 64 and opened % 64 == 0:  # forget sequences that no piece fits any more
                stay = np.flatnonzero((free >= least).all(axis=0))
                room[:, : len(stay)], names[: len(stay)] = free[:, stay], names[stay]
                used = len(stay)
            at, names[used] = used, opened
            room[:, used] = 1.0
            used, opened = used + 1, opened + 1
        room[:, at] -= need[:, 0]
        sequence[i] = names[at]
        offset[i] = filled[names[at]]
        filled[names[at]] += lengths[i]
    return sequence, offset


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    capacity: Capacity = Capacity(),
    by: str = "norm",
    group_rows: int = 20_000,
) -> DataFrame:
    """Packs every document into sequences within ``capacity``.

    A document's tokens are its text's ids and ``end_id``.  Pieces are dealt
    evenly into groups of about ``group_rows`` and each group is packed by
    itself, longest piece first; a group wastes at most about one sequence in
    thousands, and no task holds more than its groups.

    A null or empty text is ``end_id`` alone, a null ``doc_id`` stays null, and
    repeated rows are packed once each.  Other columns are ignored.  An empty
    table gives an empty result.  Returns ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``.
    """
    longest = min(capacity.tokens, int(capacity.attention**0.5))
    pieces = stored(cut_documents(documents, tokenizer, end_id, longest), "pieces")
    groups = max(1, -(-pieces.count() // group_rows))

    def pack(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort((rows["piece"], rows["ids_crc32"], -rows["length"]))
        rows = rows.iloc[order]
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity, by)
        return rows.drop(columns="part").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    # Reading the stored pieces again gives the same row numbers, so a repeated task deals rows alike.
    dealt = pieces.withColumn("part", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("part").applyInPandas(pack, PACKED)
