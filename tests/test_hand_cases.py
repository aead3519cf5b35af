"""Cases worked out by hand from the report definitions."""

from __future__ import annotations

import datetime as dt

import pytest

from padron.plans import admissions as adm
from padron.plans import enrichment as enr
from padron.plans import municipal as mun

from tests.tables import applicants, charges


def test_fee_stats_keeps_programme_without_paid_rows(spark):
    p = applicants(spark, [
        {"uuid": "a", "escuela": "X", "pago": 0}, {"uuid": "b", "escuela": "X"},
        {"uuid": "c", "escuela": "Y", "pago": 0}, {"uuid": "d", "escuela": "Y", "pago": 100},
        {"uuid": "e", "escuela": "Y", "pago": 300},
    ])
    got = {r["escuela"]: tuple(r)[1:] for r in adm.fee_stats_by_programme(p).collect()}
    assert got["X"] == (0.0, 0.0, 0.0, 0.0, 0)
    assert got["Y"] == (300.0, 100.0, 200.0, 200.0, 2)


def test_age_profile_index_quartiles(spark):
    p = applicants(spark, [{"uuid": str(a), "edad": a} for a in (10, 20, 30, 40)] + [{"uuid": "n"}])
    r = adm.age_profile(p).first()
    assert (r["n"], r["mediana"], r["varianza"], r["q1"], r["q3"], r["iqr"]) == (4, 25.0, 125.0, 20.0, 40.0, 20.0)
    assert (r["promedio"], r["rango"], r["desviacion"], r["coef_variacion"]) == (25.0, 30.0, 11.18, 44.72)


def test_profile_of_nothing_is_one_empty_row(spark):
    p = applicants(spark, [{"uuid": "a"}])
    r = adm.fee_profile(p).collect()
    assert len(r) == 1 and r[0]["n"] == 0 and r[0]["promedio"] is None and r[0]["q1"] is None


def test_fee_gap_with_men_only(spark):
    p = applicants(spark, [{"uuid": "a", "escuela": "MINAS", "sexo": "MASCULINO", "pago": 100}])
    assert tuple(adm.fee_gap_by_sex(p).first()) == ("MINAS", 100.0, 0.0, 0.0, 100.0)


def test_diversity(spark):
    p = applicants(spark, [
        {"uuid": "1", "departamento": "A", "escuela": "X"}, {"uuid": "2", "departamento": "A", "escuela": "X"},
        {"uuid": "3", "departamento": "A", "escuela": "Y"}, {"uuid": "4", "departamento": "A", "escuela": "Y"},
        {"uuid": "5", "departamento": "B", "escuela": None}, {"uuid": "6", "departamento": "B", "escuela": None},
    ])
    got = {r["departamento"]: tuple(r)[1:] for r in adm.programme_diversity(p).collect()}
    assert got["A"] == (2, 4, 0.6931, 1.0)
    assert got["B"] == (1, 2, 0.0, 0.0)


def test_competition_unlisted_programme(spark):
    p = applicants(spark, [{"uuid": str(i), "escuela": "OTRA"} for i in range(25)])
    assert tuple(adm.programme_competition(p).first()) == ("OTRA", 25, 50, 0.5, 200.0, 200.0)


def test_sex_comparison_null_programme_gives_two_rows(spark):
    p = applicants(spark, [
        {"uuid": "1", "escuela": None, "sexo": "FEMENINO", "edad": 20},
        {"uuid": "2", "escuela": "X", "sexo": "MASCULINO", "edad": 30},
    ])
    rows = sorted(adm.programme_sex_comparison(p).collect(), key=lambda r: (r["carrera"] or "", r["hombres"] is not None))
    assert [tuple(r) for r in rows] == [(None, 1, None, None, 20.0), (None, None, 0, 1, None), ("X", 1, 1, 0, 30.0)]


def test_route_comparison_share_above_100(spark):
    p = applicants(spark, [{"uuid": "1", "escuela": "X", "modalidad": "M", "pago": 0},
                           {"uuid": "2", "escuela": "X", "modalidad": "M", "pago": 100}])
    r = adm.programme_route_fee_comparison(p).first()
    assert r["pct_participacion"] == 200.0 and r["nivel_pago"] == "BAJO"


def test_period_pairs_fan_out(spark):
    rows = [{"cod_contribuyente": "T", "distrito": "D", "periodo": "2024", "monto_serenazgo": float(i)} for i in (1, 2)]
    rows += [{"cod_contribuyente": "T", "distrito": "D", "periodo": "2025", "monto_serenazgo": float(i)} for i in (5, 6, 7)]
    rows += [{"cod_contribuyente": "T", "distrito": None, "periodo": "2025", "monto_serenazgo": 9.0},
             {"cod_contribuyente": "T", "distrito": "D", "periodo": " 2025", "monto_serenazgo": 9.0}]
    got = mun.patrol_change(charges(spark, rows)).collect()
    assert len(got) == 6
    assert sorted(r["variacion_monto"] for r in got) == [3.0, 4.0, 4.0, 5.0, 5.0, 6.0]


def test_running_mean_age_includes_ties(spark):
    p = applicants(spark, [
        {"uuid": "a", "departamento": "R", "escuela": "X", "pago": 300, "edad": 20},
        {"uuid": "b", "departamento": "R", "escuela": "X", "pago": 300, "edad": 30},
        {"uuid": "c", "departamento": "R", "escuela": "X", "pago": 100, "edad": 40},
    ])
    got = {r["uuid"]: r for r in adm.fee_window_metrics(p).collect()}
    assert [got[u]["edad_prom_dept"] for u in "abc"] == [25.0, 25.0, 30.0]
    assert [got[u]["ranking_pago_dept"] for u in "abc"] == [1, 2, 3]
    assert [got[u]["rank_pago_carrera"] for u in "abc"] == [1, 1, 3]
    assert [got[u]["pago_anterior"] for u in "abc"] == [None, 300, 300]
    assert [got[u]["pago_siguiente"] for u in "abc"] == [300, 100, None]
    assert [got[u]["percentil_pago"] for u in "abc"] == [0.0, 0.0, 1.0]


def test_periods_read_as_years(spark):
    rows = [{"cod_contribuyente": "T", "periodo": t} for t in ("2024.0", " 2024", "2O24", "S/P", None, "2024.7")]
    got = [r["periodo"] for r in charges(spark, rows).collect()]
    assert got == [2024, 2024, None, None, None, 2024]


def test_multi_period_list_keeps_repeats(spark):
    rows = [
        {"cod_contribuyente": "T", "distrito": "D", "periodo": p, "monto_parque_jardin": m}
        for p, m in (("2025", 1.0), ("2024", 1.0), ("2024", 2.0), (None, 3.0), (" 2024", 1.0))
    ] + [{"cod_contribuyente": "U", "distrito": "D", "periodo": "2024", "monto_parque_jardin": 1.0}]
    got = sorted(mun.multi_period_taxpayers(charges(spark, rows)).collect(), key=lambda r: r["monto_parque_jardin"])
    assert [r["monto_parque_jardin"] for r in got] == [1.0, 2.0, 3.0]
    assert all(r["num_periodos"] == 3 and r["periodos"] == [" 2024", "2024", "2024", "2025"] for r in got)


def test_efficiency_score_zero_without_spread(spark):
    rows = [{"cod_contribuyente": str(i), "distrito": "D", "periodo": "2024", "monto_serenazgo": 10.0,
             "descuento_tope_serenazgo": 1.0} for i in range(11)]
    r = mun.efficiency_by_period(charges(spark, rows)).first()
    assert (r["registros"], r["eficiencia_promedio"], r["variabilidad_eficiencia"], r["ratio_neto_bruto"], r["score_eficiencia"]) == (
        11, 90.0, 0.0, 0.9, 0.0,
    )


def test_nested_records(spark):
    p = applicants(spark, [
        {"uuid": "u1", "departamento": None, "escuela": "X", "pago": 5, "edad": 20, "sexo": "F", "modalidad": "M"},
        {"uuid": "u2", "departamento": "LIMA", "escuela": None, "pago": 7},
        {"uuid": "u3", "departamento": "LIMA", "escuela": "X"},
    ])
    got = {r["uuid"]: r for r in enr.nested_applicant_records(p).collect()}
    assert set(got) == {"u1", "u2"}
    assert got["u1"]["datos_json"] == '{"id":"u1","career":"X","payment":5}'
    assert got["u2"]["datos_json"] == '{"id":"u2","payment":7}'
    assert got["u1"]["md5_identificador"] is None
    import hashlib

    assert got["u2"]["md5_identificador"] == hashlib.md5(b"u2LIMA").hexdigest()
    assert got["u1"]["ubicacion_array"] == [None, "X"]
    assert got["u1"]["perfil_estudiante"]["años"] == 20
    assert got["u2"]["datos_mapa"] == {"departamento": "LIMA", "carrera": None, "pago": "7"}
    assert got["u1"]["pago_double"] == 5.0 and got["u1"]["pago_sin_null"] == 5


def test_date_features_as_of(spark):
    p = applicants(spark, [{"uuid": "a", "annio_postulacion": 2020, "edad": 25},
                           {"uuid": "b", "annio_postulacion": None, "edad": 30}, {"uuid": "c", "edad": None}])
    as_of = dt.datetime(2025, 3, 4, 10, 30)
    got = {r["uuid"]: r for r in enr.application_date_features(p, as_of).collect()}
    a = got["a"]
    assert (a["anio_nacimiento_estimado"], a["fecha_actual"], a["fecha_postulacion"], a["anio_actual"],
            a["anios_desde_postulacion"], a["fecha_formateada"], a["decada_nacimiento"]) == (
        1995, dt.date(2025, 3, 4), dt.date(2020, 1, 1), 2025, 5, "04/03/2025", "1990s")
    assert got["b"]["anio_nacimiento_estimado"] is None and got["b"]["decada_nacimiento"] == "Anterior"
    assert set(got) == {"a", "b"}


def test_text_features(spark):
    p = applicants(spark, [
        {"uuid": "abcdef", "escuela": "INGENIERÍA CIVIL", "departamento": "Cusco", "sexo": "FEMENINO"},
        {"uuid": "x", "escuela": "INGENIÉRIA CIVIL", "departamento": None},
        {"uuid": "y", "escuela": "ARTES"},
    ])
    got = {r["uuid"]: r for r in enr.programme_text_features(p).collect()}
    assert set(got) == {"abcdef", "x"}
    a = got["abcdef"]
    assert (a["departamento_minuscula"], a["longitud_carrera"], a["prefijo_uuid"], a["ubicacion_carrera"], a["sexo_abrev"],
            a["carrera_abrev"]) == ("cusco", 16, "abcd", "Cusco - INGENIERÍA CIVIL", "F", "ING. CIVIL")
    x = got["x"]
    assert x["longitud_carrera"] == 17 and x["carrera_abrev"] == "INGENIÉRIA CIVIL" and x["ubicacion_carrera"] is None
    assert x["sexo_abrev"] == "N/A"
