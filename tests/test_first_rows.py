"""Reports that keep their first rows per group before joining return the same rows as the whole report."""

from __future__ import annotations

import random

import pytest

from padron.plans import admissions as adm

SCHEMA = "uuid string, departamento string, provincia string, distrito_origen string, escuela string, sexo string, edad int, pago int"


@pytest.fixture(scope="module")
def applicants(spark):
    pick = random.Random(5)
    rows = [
        (f"{i:04d}", pick.choice(["LIMA", "LIMA", "CUSCO", None]), pick.choice(["P1", None, "P1"]), "D1",
         pick.choice(["A", "B", None]), pick.choice(["MASCULINO", "FEMENINO"]), pick.choice([17, 18, 40, None]),
         pick.choice([0, 100, 250, 250, None]))
        for i in range(400)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("report", [adm.age_vs_local_area, adm.fee_vs_region_and_programme])
@pytest.mark.parametrize("limit", [1, 7, 150, 500])
def test_first_rows_equal_those_of_the_whole_report(applicants, report, limit):
    assert report(applicants, limit=limit).collect() == report(applicants, limit=None).collect()[:limit]


def test_applicants_of_no_region_and_programme_come_in_id_order(spark):
    rows = [(f"{i}", None, None, None, None, "MASCULINO", 18, i) for i in range(5)]
    got = adm.fee_vs_region_and_programme(spark.createDataFrame(rows, SCHEMA), limit=2).collect()
    assert [r["uuid"] for r in got] == ["0", "1"]
