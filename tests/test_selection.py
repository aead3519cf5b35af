"""Tiles by selection equal Spark's own ``ntile``, also where equal rows lie across an edge."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from padron.operators.selection import rows_at, with_tiles

SCHEMA = "a int, b string, c int"


def made_rows(seed: int, n: int, copies: float) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(rng.choice([None, 1, 1, 1, 2, 9]), rng.choice([None, "é", "z", str(rng.randint(0, 999))]), rng.randint(0, 3)) for _ in range(n)]
    return rows + [(1, "z", 1)] * int(copies * n)


@pytest.mark.parametrize("n, copies", [(0, 0), (1, 0), (3, 0), (500, 0), (500, 3.0), (2000, 0.5)])
def test_tiles_equal_ntile(spark, n, copies):
    df = spark.createDataFrame(made_rows(n, n, copies), SCHEMA).repartition(4)
    order = ["a", "b", "c"]
    expected = df.withColumn("tile", F.ntile(4).over(Window.orderBy(*order)))
    text = lambda found: sorted(map(str, found.collect()))
    assert text(with_tiles(df, order, 4, "tile")) == text(expected)


@pytest.mark.parametrize("sample", [20, 100, 10_000])
def test_selection_narrows_to_the_asked_rows(spark, sample):
    rows = made_rows(7, 3000, 0.4)
    ordered = sorted(rows, key=lambda row: [(v is not None, v) for v in row])
    positions = [0, 1, 1050, 2100, 3000, len(rows) - 1]
    found = rows_at(spark.createDataFrame(rows, SCHEMA), ["a", "b", "c"], positions, len(rows), sample)
    assert found == [(ordered[p], ordered.index(ordered[p])) for p in positions]
