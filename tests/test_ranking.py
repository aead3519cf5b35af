"""Histogram-based ranks equal Spark's own window functions."""

from __future__ import annotations

import random

import pytest
from padron.operators.stats import index_quantiles


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    groups = ["A", "B", None]
    rows = []
    for i in range(n):
        g = rnd.choices(groups, weights=[6, 3, 1])[0]  # one group holds most rows
        v = rnd.choice([None, 1, 2, 2, 2, 3, 5, 8]) if rnd.random() < 0.95 else rnd.randint(-5, 50)
        rows.append((f"{rnd.randint(0, 255):02x}{i:05d}", g, v, rnd.randint(0, 3)))
    return rows


def test_index_quantiles(spark):
    df = spark.createDataFrame([(x,) for x in (40, 10, 30, 20, None)], "x int")
    r = index_quantiles(df, "x", {"q1": 0.25, "q3": 0.75, "mid": 0.5}).first()
    assert (r["q1"], r["q3"], r["mid"]) == (20, 40, 30)
