"""Applicant reports against the same rules written as plain Python over the tables' rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from padron.plans import admissions as adm
from padron.sources.tables import load_table

from tests.compare import diff


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def tables(request, spark):
    folder = request.getfixturevalue(request.param)
    p = load_table(spark, folder, "postulantes")
    return p, p.collect()


def rounded(value: Fraction | None, places: int = 2) -> float | None:
    if value is None:
        return None
    exact = Decimal(value.numerator) / Decimal(value.denominator)
    return float(exact.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def mean(values) -> float | None:
    known = [v for v in values if v is not None]
    return rounded(Fraction(sum(known), len(known))) if known else None


def share(part: int, whole: int) -> float:
    return rounded(Fraction(100 * part, whole))


def grouped(rows, *keys, least=1):
    found = defaultdict(list)
    for r in rows:
        found[tuple(k(r) if callable(k) else r[k] for k in keys)].append(r)
    return {k: g for k, g in found.items() if len(g) >= least}


def distinct(g, column) -> int:
    return len({r[column] for r in g} - {None})


def having(g, **values) -> int:
    return sum(all(r[c] == v for c, v in values.items()) for r in g)


def paid(g) -> list[int]:
    return [r["pago"] for r in g if r["pago"] is not None and r["pago"] > 0]


def same(df, expected) -> None:
    got = [tuple(r) for r in df.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected)), diff(expected, got)


def test_location_breakdown(tables):
    p, rows = tables
    same(adm.location_breakdown(p), [
        (*k, len(g), distinct(g, "escuela"), distinct(g, "modalidad"), having(g, sexo="MASCULINO"), having(g, sexo="FEMENINO"),
         mean(r["edad"] for r in g), mean(paid(g)))
        for k, g in grouped(rows, "departamento", "provincia", "tipo_comunidad", least=10).items()])


def test_academic_demographics(tables):
    p, rows = tables
    band = lambda r: next(name for most, name in ((17, "MENOR_18"), (22, "18_22"), (27, "23_27"), (999, "MAYOR_27")) if r["edad"] <= most)
    aged = [r for r in rows if r["edad"] is not None]
    same(adm.academic_demographics(p), [
        (*k, len(g), len(paid(g)), having(g, tiene_discapacidad="SI"), mean(paid(g)), min(paid(g), default=None),
         max((r["pago"] for r in g if r["pago"] is not None), default=None))
        for k, g in grouped(aged, "escuela", "modalidad", "sexo", band, least=5).items()])


def test_regional_language_profiles(tables):
    p, rows = tables
    level = lambda k: "COMPETENCIA_COMPLETA" if k[2:] == ("SI",) * 3 else "COMPETENCIA_PARCIAL" if "SI" in k[2:] else "SIN_COMPETENCIA"
    same(adm.regional_language_profiles(p), [
        (*k, len(g), distinct(g, "escuela"), mean(r["edad"] for r in g), having(g, sexo="MASCULINO"), having(g, sexo="FEMENINO"),
         share(having(g, sexo="FEMENINO"), len(g)), level(k))
        for k, g in grouped(rows, "departamento", "idioma", "lee", "escribe", "habla", least=3).items()])


def test_fee_tiers_by_year(tables):
    p, rows = tables

    def tier(r):
        if not r["pago"]:
            return "SIN_PAGO"
        return next((name for most, name in ((50, "PAGO_BAJO"), (150, "PAGO_MEDIO"), (300, "PAGO_ALTO")) if r["pago"] <= most), "PAGO_PREMIUM")

    dated = [r for r in rows if r["annio_postulacion"] is not None]
    ages = lambda g: [r["edad"] for r in g if r["edad"] is not None]
    same(adm.fee_tiers_by_year(p), [
        (*k, len(g), distinct(g, "departamento"), distinct(g, "escuela"), mean(ages(g)), min(ages(g), default=None),
         max(ages(g), default=None), sum(paid(g)), mean(paid(g)))
        for k, g in grouped(dated, "annio_postulacion", tier, "modalidad").items()])


def test_inclusion_groups(tables):
    p, rows = tables

    def category(disability, community):
        if disability == "SI":
            return "GRUPO_PRIORITARIO"
        return "GRUPO_VULNERABLE" if community in ("RURAL", "COMUNIDAD NATIVA") else "GRUPO_REGULAR"

    skilled = lambda g, value: having(g, lee=value, escribe=value, habla=value)
    same(adm.inclusion_groups(p), [
        (*k, len(g), distinct(g, "escuela"), distinct(g, "departamento"), mean(r["edad"] for r in g), len(paid(g)),
         share(len(paid(g)), len(g)), mean(paid(g)), skilled(g, "SI"), skilled(g, "NO"), share(skilled(g, "SI"), len(g)), category(*k[:2]))
        for k, g in grouped(rows, "tiene_discapacidad", "tipo_comunidad", "modalidad", "sexo", least=2).items()])


def listed(report, key, expected, limit) -> None:
    """The whole report has the expected rows in order, and the limited one is its beginning."""
    whole = [tuple(r) for r in report(None).collect()]
    assert sorted(map(repr, whole)) == sorted(map(repr, expected)), diff(expected, whole)
    assert [key(r) for r in whole] == sorted(map(key, expected))
    assert [key(tuple(r)) for r in report(limit).collect()] == sorted(map(key, expected))[:limit]


def test_inclusion_score(tables):
    p, rows = tables

    def scored(r):
        points = 4 * r["pago"] + 3 * r["edad"] + 100 * (r["sexo"] == "FEMENINO") + 150 * (r["tiene_discapacidad"] == "SI")
        if r["pago"] > 200 and r["edad"] < 25:
            category = "PREMIUM_JOVEN"
        elif r["pago"] > 150:
            category = "ALTO_VALOR"
        else:
            category = "PRIORITARIO" if r["tiene_discapacidad"] == "SI" or r["tipo_comunidad"] == "RURAL" else "REGULAR"
        return (*(r[c] for c in ("uuid", "escuela", "departamento", "modalidad", "edad", "pago")), points / 10, category)

    kept = [r for r in rows if paid([r]) and r["edad"] is not None and r["departamento"] in ("LIMA", "AREQUIPA", "CUSCO", "PIURA")]
    listed(lambda n: adm.inclusion_score(p, limit=n), lambda r: (r[7], -r[6], -r[5], r[4], r[0]), [scored(r) for r in kept], 25)


def test_priority_scorecard(tables):
    p, rows = tables

    def scores(r):
        disabled, route, region = r["tiene_discapacidad"] == "SI", r["modalidad"] or "", r["departamento"]
        rural, chance = r["tipo_comunidad"] in ("RURAL", "COMUNIDAD NATIVA"), "OPORTUNIDAD" in route
        first = lambda rules, other: next((points for holds, points in rules if holds), other)
        priority = first([(disabled, 100), (rural, 80), (r["sexo"] == "FEMENINO" and chance, 60),
                          (region is not None and region not in ("LIMA", "AREQUIPA", "CUSCO"), 40)], 20)
        fee = r["pago"] or 0
        economic = first([(fee == 0, 100), (fee <= 50, 80), (fee <= 100, 60), (fee <= 200, 40)], 20)
        academic = first([(route == "EXONERADO", 100), (chance and r["edad"] <= 20, 80), (chance, 60), (route == "EXTRAORDINARIO", 40)], 20)
        return priority, economic, academic, (10, 40, 70, 100)[sum(r[c] == "SI" for c in ("lee", "escribe", "habla"))]

    columns = ("uuid", "departamento", "escuela", "modalidad", "sexo", "edad", "pago", "tiene_discapacidad", "tipo_comunidad")
    null_first = lambda v: (v is not None, v)

    def place(r):
        disabled, rural = r[7] == "SI", r[8] in ("RURAL", "COMUNIDAD NATIVA")
        tier = (1 if r[8] == "RURAL" else 2) if disabled else 3 if rural else 4
        return tier, -sum(r[9:]), null_first(r[6]), null_first(r[5]), null_first(r[1]), r[0]

    expected = [(*(r[c] for c in columns), *scores(r)) for r in rows if r["edad"] is not None]
    listed(lambda n: adm.priority_scorecard(p, limit=n), place, expected, 30)


def test_applicant_segments(tables):
    p, rows = tables
    sizes = {k[0]: len(g) for k, g in grouped(rows, "departamento").items()}

    def segments(r):
        fee, age = r["pago"] or 0, r["edad"]
        disabled = r["tiene_discapacidad"] == "SI"
        if fee > 250:
            yield "ALTO_RENDIMIENTO", "Pago superior a 250 soles", 1, fee
        if disabled or r["tipo_comunidad"] == "RURAL":
            yield "INCLUSION_SOCIAL", "Discapacidad o comunidad rural", 2, 1 if disabled else 2
        if age is not None and 16 <= age <= 19 and "OPORTUNIDAD" in (r["modalidad"] or "") and fee > 100:
            yield "JOVENES_TALENTO", "Jóvenes de 16-19 años con modalidad oportunidad", 3, age
        if fee > 0 and r["departamento"] is not None and sizes[r["departamento"]] < 100:
            yield "DIVERSIDAD_GEOGRAFICA", "Departamentos con menor representación", 4, fee

    expected = [(name, r["uuid"], r["escuela"], r["departamento"], r["pago"], r["edad"], criterion, number, value)
                for r in rows for name, criterion, number, value in segments(r)]
    listed(lambda n: adm.applicant_segments(p, limit=n), lambda r: (r[7], r[8], r[1]), expected, 40)


def test_competitiveness_index(tables):
    p, rows = tables
    payers = [r for r in rows if paid([r])]
    overall = Fraction(sum(paid(payers)), len(payers))
    expected = {}
    for (programme,), g in grouped(payers, "escuela", least=50).items():
        fee = Fraction(sum(paid(g)), len(g))
        if distinct(g, "departamento") >= 3 and fee > overall * 4 / 5:
            index = Fraction(4, 10) * len(g) + Fraction(3, 10) * distinct(g, "departamento") + Fraction(3, 1000) * fee
            women, disabled = having(g, sexo="FEMENINO"), having(g, tiene_discapacidad="SI")
            expected[programme] = (len(g), distinct(g, "departamento"), distinct(g, "modalidad"), rounded(fee), women, disabled,
                                   share(women, len(g)), share(disabled, len(g)), rounded(index))
    found = adm.competitiveness_index(p).select(
        "escuela", "total_postulantes", "diversidad_geografica", "modalidades_disponibles", "pago_promedio", "mujeres",
        "con_discapacidad", "pct_mujeres", "pct_discapacidad", "indice_competitividad").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected
