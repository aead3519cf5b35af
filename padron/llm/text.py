"""Words of a text, and tables kept on shared storage between passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.session import fresh_output_dir


def raw_words(text: str | None) -> list[bytes]:
    """Runs of characters other than space and the controls 9 to 13, as UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def lower_words(text: str | None) -> list[bytes]:
    """``raw_words`` with the letters A-Z lower-cased and all others left as they are."""
    return (text or "").encode("utf-8", "replace").lower().split()


def stored(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later passes start from the files, so a lost executor repeats one read and
    not the work behind it.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_small(df: DataFrame, small: DataFrame, on: str, most_rows: int = 20_000) -> DataFrame:
    """``df`` joined with a stored table, which is sent to all workers if it has few rows.

    That leaves the rows of ``df`` where they are, so that one frequent key
    does not gather them in one task; a larger table is joined by key.
    """
    return df.join(F.broadcast(small) if small.count() <= most_rows else small, on)


def possible_matches(df: DataFrame, table: DataFrame, on: str, bits_per_row: int = 16, most_words: int = 2**22) -> DataFrame:
    """``df`` without nearly all rows that find no key in a stored table; no row that finds one is lost.

    A join that few rows survive then has to deal only these by key.  Each key of the
    table sets three bits in one of many 64-bit words (a Bloom filter), which are sent to
    all workers; about one row in a hundred stays without having a key there.  Beyond
    ``most_words`` the filter grows no further, and more rows stay.
    """
    words = min(most_words, table.count() * bits_per_row // 64 + 1)
    own = F.xxhash64(on)
    word = F.pmod(own, F.lit(words))
    places = [F.shiftrightunsigned(own, at).cast("int").bitwiseAND(63) for at in (40, 48, 56)]
    mask = reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places])
    marks = table.groupBy(word.alias("__word")).agg(F.bit_or(mask).alias("__marks"))
    return df.join(F.broadcast(marks), word == F.col("__word")).where(F.col("__marks").bitwiseAND(mask) == mask).select(*df.columns)


def joined_evenly(rows: DataFrame, table: DataFrame, on: list[str], count: str, most_keys: int = 2_000) -> DataFrame:
    """``rows`` joined with a stored table of one row per key, so that no key gathers its rows in one task.

    ``count`` is the table's column with the number of rows of each key.  At most
    ``most_keys`` keys can have more than one in ``most_keys`` of all rows; they are sent to all
    workers, and the others are joined by key.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = F.broadcast(table.where(F.col(count) * most_keys > total))
    others = rows.join(frequent.select(*on), on, "left_anti")
    return rows.join(frequent, on).unionByName(others.join(table.where(F.col(count) * most_keys <= total), on))


_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """Words without ASCII punctuation, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()
