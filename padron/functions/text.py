"""Tidy forms of names, so that untidy deliveries of one name are counted together."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Latin letters with an accent, and the same letters without it.
_LETTERS = [(chr(c), unicodedata.normalize("NFD", chr(c))[0]) for c in range(0xC0, 0x250)]
ACCENTED = "".join(letter for letter, plain in _LETTERS if plain != letter)
PLAIN = "".join(plain for letter, plain in _LETTERS if plain != letter)


def one_spaced(text: Column) -> Column:
    """Each run of white space as one space, none at the ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def plain_name(text: Column) -> Column:
    """Upper case without accents, single spaces."""
    return one_spaced(F.upper(F.translate(F.regexp_replace(text, r"\p{M}", ""), ACCENTED, PLAIN)))


def composed(text: Column) -> Column:
    """The text in composed form (NFC), by the ICU library that Spark brings.

    Characters below U+0300 are composed already, so only texts with others are handed over.
    """
    nfc = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    return F.when(text.rlike(r"[^\x{0}-\x{2FF}]"), nfc).otherwise(text)


def tidied(df: DataFrame, columns: Sequence[str], empty_to_null: bool = False) -> DataFrame:
    """``df`` with the texts of ``columns`` in upper case, composed (NFC) and single-spaced."""
    clean = df.withColumns({c: composed(one_spaced(F.upper(c))) for c in columns})
    return clean.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns}) if empty_to_null else clean
