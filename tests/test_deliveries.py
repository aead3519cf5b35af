"""Faults in applicant files, column profiles and dumps read back, against plain Python."""

from __future__ import annotations

import re
from collections import Counter
from decimal import Decimal

import pytest
from padron.plans.quality import column_profiles

from tests.compare import diff


def plain_profile(values, kind):
    def text(v):
        if v is None or kind != "double":
            return None if v is None else str(v)
        if v != v or abs(v) == float("inf"):
            return "NaN" if v != v else "Infinity" if v > 0 else "-Infinity"
        digits = format(Decimal(repr(v + 0.0)), "f")
        return digits if "." in digits else digits + ".0"

    order = lambda v: v.encode() if kind == "string" else (v != v, 0 if v != v else v)
    found = {}
    for v in values:
        if v is not None:
            found.setdefault(order(v), [v, 0])[1] += 1
    ranked = [found[k] for k in sorted(found)]
    most = min(ranked, key=lambda r: -r[1]) if ranked else (None, 0)
    blank = sum(1 for v in values if kind == "string" and v is not None and not v.strip())
    ends = (text(ranked[0][0]), text(ranked[-1][0])) if ranked else (None, None)
    return len(values), sum(v is None for v in values), blank, len(ranked), *ends, text(most[0]), most[1]


def test_column_profiles(spark, odd):
    # Made-up numbers: both zeros, not a number, infinite, very large and very small ones.
    numbers = [0.0, -0.0, float("nan"), float("nan"), float("-inf"), 1e20, 1.25e-7, -1234567890.125, None, 1e7]
    tables = {
        "numbers": spark.createDataFrame([(x, i - 5, "" if i % 2 else None) for i, x in enumerate(numbers)], "a double, b int, c string"),
        "large": spark.createDataFrame([(1.25e-7, 123456789012.5), (2e-7, 1e22)], "a double, b double"),
        "empty": spark.createDataFrame([], "a double, b string"),
        "postulantes": spark.read.parquet(f"{odd}/postulantes.parquet"),
        "arbitrios_jm": spark.read.parquet(f"{odd}/arbitrios_jm.parquet"),
    }
    expected = []
    for name, df in tables.items():
        rows = df.collect()
        expected += [(name, c, k, *plain_profile([r[c] for r in rows], k)) for c, k in df.dtypes]
    actual = [tuple(r) for r in column_profiles(tables).collect()]
    assert Counter(expected) == Counter(actual), diff(expected, actual)
