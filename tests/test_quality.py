"""Data-quality views on tiny tables and on the test folders."""

from __future__ import annotations
from padron.plans import quality

from tests.tables import applicants, charges


def test_repeat_deliveries(spark):
    base = {"uuid": "a", "fecha_corte": 20240630, "annio_postulacion": 2022, "escuela": "X"}
    p = applicants(spark, [
        base, dict(base), dict(base, fecha_corte=20250630, annio_postulacion=2023), dict(base, escuela=None),
        {"uuid": "b", "fecha_corte": 20240630},
    ])
    rows = quality.applicant_repeat_deliveries(p).collect()
    assert [tuple(r) for r in rows] == [("a", 4, 2, [2022, 2023], 1)]


def test_district_variants(spark):
    names = ["JESUS MARIA", "Jesus Maria", "JESÚS MARÍA", " JESUS  MARIA", "LINCE", None]
    c = charges(spark, [{"cod_contribuyente": str(i), "distrito": d} for i, d in enumerate(names)])
    got = {r["distrito"]: r for r in quality.district_name_variants(c).collect()}
    assert set(got) == set(names) - {None}
    assert all(got[n]["distrito_normalizado"] == "JESUS MARIA" and got[n]["variantes"] == 4 for n in names[:4])
    assert got["LINCE"]["filas_normalizado"] == 1
