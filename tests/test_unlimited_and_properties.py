"""Top-k reports without their limit, and laws the results must obey."""

from __future__ import annotations

import re

import pytest
from padron.plans import admissions as adm

from tests.compare import diff


def test_fee_percentile_cut_keeps_whole_tie_blocks(spark):
    # Seven rows share the second-highest fee, so the cut after three rows
    # falls inside that tie block; ranks, neighbours and tiles must still
    # count every row.
    rows = [("u0", "A", 900, 20)] + [(f"t{i}", "AB"[i % 2], 500, 18 + i) for i in range(7)]
    rows += [(f"l{i}", "AB"[i % 2], 100 + i, 30) for i in range(12)]
    p = spark.createDataFrame(rows, "uuid string, escuela string, pago int, edad int")
    for k in (1, 2, 3, 8, 9):
        assert adm.fee_percentiles(p, limit=k).collect() == adm.fee_percentiles(p, limit=p.count()).limit(k).collect()
