"""Taxpayers' charges by period against rows worked out by hand."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from padron.functions.columns import rnd, rounded_cents
from padron.plans import municipal as mun

from tests.tables import charges


def _row(taxpayer, district, period, charge):
    return {"cod_contribuyente": taxpayer, "distrito": district, "periodo": period, "monto_serenazgo": charge}


def test_change_has_one_row_per_taxpayer_and_district(spark):
    rows = [_row("A", "D", "2024", 0.01), _row("A", "D", "2024", 0.02), _row("A", "D", "2025", 5.0), _row("A", "D", "2023", 9.0),
            _row("A", "E", "2025", 1.0), _row(None, None, "2024", None), _row("B", "D", " 2024", 7.0)]
    got = {tuple(r) for r in mun.patrol_change_by_taxpayer(charges(spark, rows)).collect()}
    assert got == {("A", "D", 2, 1, 0.03, 5.0, 0.02, 5.0, 4.97), ("A", "E", 0, 1, None, 1.0, None, 1.0, None),
                   (None, None, 1, 0, None, None, None, None, None)}


def test_period_counts_keep_taxpayers_of_several_periods(spark):
    rows = [_row("A", "D", "2024", 1.0)] * 2 + [_row("A", "E", " 2024", 1.0), _row("A", "E", None, 1.0)]
    rows += [_row("B", "D", "2024", 1.0), _row("B", "D", None, 1.0), _row(None, "D", "2024", 1.0), _row(None, "D", "2025", 1.0)]
    got = {tuple(r) for r in mun.taxpayer_period_counts(charges(spark, rows)).collect()}
    assert got == {("A", "2024", 2, 2), ("A", " 2024", 1, 2)}


def test_equal_rows_are_paired_once_and_then_repeated(spark):
    rows = [_row("A", "D", "2024", v) for v in [1.0] * 230 + [None] * 3 + [2.005]]
    rows += [_row("A", "D", "2025", v) for v in [4.01] * 120 + [None, 1.0]]
    rows += [_row("A", None, "2024", 1.0), _row("A", None, "2025", 1.0), _row("B", "D", "2024", 3.0)]
    want = Counter(
        (b["monto_serenazgo"], a["monto_serenazgo"]) for b in rows for a in rows
        if (b["periodo"], a["periodo"]) == ("2024", "2025") and b["cod_contribuyente"] == a["cod_contribuyente"] and b["distrito"] and a["distrito"])
    for bucket in (500_000, 1000):
        got = mun.patrol_change(charges(spark, rows), pairs_per_bucket=bucket)
        plan = got._jdf.queryExecution().sparkPlan().toString().splitlines()
        assert "Generate explode" in "".join(plan[:[i for i, line in enumerate(plan) if "Join" in line][0]])
        found = got.collect()
        assert Counter((r["monto_2024"], r["monto_2025"]) for r in found) == want
        assert {r["variacion_monto"] for r in found if r["monto_2024"] == 1.0} == {3.01, None, 0.0}


def test_cents_are_rounded_as_through_their_text(spark):
    values = [1.005, -1.005, 2.675, 0.005, -0.005, -0.001, 0.0, 4.01 - 2.005, 1e15 + 0.5, 123456789.125, 1e300, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", rounded_cents(F.col("v")).cast("string").alias("got"), rnd("v", 2).cast("string").alias("want")).collect():
        assert r["got"] == r["want"], r
