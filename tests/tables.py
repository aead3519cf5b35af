"""Tiny tables with the applicant and charge schemas, built inside tests."""

from __future__ import annotations

from padron.plans.admissions import ALL_COLUMNS
from padron.sources.tables import conform_charges

INT_COLUMNS = {"fecha_corte", "annio_postulacion", "ubigeo", "ubigeo_origen", "ubigeo_ie", "edad", "pago"}
APPLICANT_SCHEMA = ", ".join(f"{c} {'int' if c in INT_COLUMNS else 'string'}" for c in ALL_COLUMNS)
CHARGE_COLUMNS = (
    "cod_contribuyente", "distrito", "periodo", "porcentaje_condominio", "monto_parque_jardin", "monto_serenazgo",
    "monto_residuos_solidos", "monto_barrido_calles", "descuento_tope_serenazgo", "descuento_tope__parque_jardin",
)
CHARGE_SCHEMA = ", ".join(f"{c} {'string' if i < 3 else 'double'}" for i, c in enumerate(CHARGE_COLUMNS))


def applicants(spark, rows):
    """Applicant rows from dicts; unnamed columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in ALL_COLUMNS) for r in rows], APPLICANT_SCHEMA)


def charges(spark, rows):
    """Typed charge rows from dicts; unnamed columns are NULL."""
    raw = spark.createDataFrame([tuple(r.get(c) for c in CHARGE_COLUMNS) for r in rows], CHARGE_SCHEMA)
    return conform_charges(raw)
