"""Rounded charge reports against exact arithmetic with Python decimals."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from padron.functions.columns import rounded_mean, rounded_quotient


def _round(value, places):
    return float(value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def _mean(values, places=2):
    values = [Decimal(repr(v)) for v in values if v is not None]
    return _round(sum(values) / len(values), places) if values else None


def _groups(rows, *keys):
    found = defaultdict(list)
    for r in rows:
        found[tuple(r[k] for k in keys)].append(r)
    return found


def test_halves_round_away_from_zero(spark):
    rows = spark.createDataFrame([("a", 0.01), ("a", 0.02), ("b", -0.01), ("b", -0.02), ("c", None)], "k string, v double")
    got = dict(rows.groupBy("k").agg(rounded_mean("v", 2)).collect())
    assert got == {"a": 0.02, "b": -0.02, "c": None}
    pair = spark.sql("SELECT CAST(1 AS decimal(24,6)) AS a, CAST(0 AS decimal(24,6)) AS z, CAST(-3 AS decimal(24,6)) AS b")
    assert pair.select(rounded_quotient(F.col("a"), F.col("z"), 2), rounded_quotient(F.col("a"), F.col("b"), 2)).first() == (
        None, Decimal("-0.33"))
