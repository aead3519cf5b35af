"""The split many-to-many join against a plain join and a brute-force model."""

from __future__ import annotations

from collections import Counter
from padron.plans import municipal as mun

from tests.tables import charges


def _multi_period_by_hand(rows):
    """Per taxpayer: distinct stored periods, all periods sorted, distinct (district, parks) rows."""
    out = set()
    codes = {r.get("cod_contribuyente") for r in rows} - {None}
    for code in codes:
        mine = [r for r in rows if r.get("cod_contribuyente") == code]
        periods = sorted(r["periodo"] for r in mine if r.get("periodo") is not None)
        if len(set(periods)) < 2:
            continue
        for d, m in {(r.get("distrito"), r.get("monto_parque_jardin")) for r in mine}:
            out.add((code, len(set(periods)), tuple(periods), d, m))
    return out


def _rows_of(df):
    return Counter(
        (r["cod_contribuyente"], r["num_periodos"], tuple(r["periodos"]), r["distrito"], r["monto_parque_jardin"])
        for r in df.collect()
    )


def test_multi_period_split_equals_brute_force(spark):
    rows = [
        {"cod_contribuyente": "HOT", "distrito": f"D{i % 7}", "periodo": ("2024", "2025", " 2024")[i % 3],
         "monto_parque_jardin": float(i % 11)}
        for i in range(300)
    ]
    rows += [{"cod_contribuyente": "HOT", "distrito": None, "periodo": None, "monto_parque_jardin": None}] * 3
    rows += [
        {"cod_contribuyente": "A", "distrito": "D1", "periodo": "2024", "monto_parque_jardin": 1.0},
        {"cod_contribuyente": "A", "distrito": "D1", "periodo": "2024", "monto_parque_jardin": 1.0},
        {"cod_contribuyente": "A", "distrito": "D2", "periodo": "2023", "monto_parque_jardin": None},
        {"cod_contribuyente": "B", "distrito": "D1", "periodo": "2024", "monto_parque_jardin": 5.0},
        {"cod_contribuyente": "B", "distrito": "D1", "periodo": None, "monto_parque_jardin": 6.0},
        {"cod_contribuyente": None, "distrito": "D1", "periodo": "2024", "monto_parque_jardin": 1.0},
        {"cod_contribuyente": None, "distrito": "D1", "periodo": "2025", "monto_parque_jardin": 1.0},
    ]
    c = charges(spark, rows)
    want = _multi_period_by_hand(rows)
    split = _rows_of(mun.multi_period_taxpayers(c, entries_per_bucket=500))
    plain = _rows_of(mun.multi_period_taxpayers(c, entries_per_bucket=10**12))
    assert set(split) == want and all(n == 1 for n in split.values())
    assert split == plain
    ordered = mun.multi_period_taxpayers(c, entries_per_bucket=500, ordered=True).collect()
    assert [r["num_periodos"] for r in ordered] == sorted((r["num_periodos"] for r in ordered), reverse=True)
    assert Counter(_rows_of(mun.multi_period_taxpayers(c, ordered=True))) == split
