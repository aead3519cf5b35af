"""Loading the analysis tables and answering SQL over them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.columns import period_year

APPLICANTS = "postulantes"
APPLICANT_LINES = "postulantes_lineas"
CHARGES = "arbitrios_jm"

# Amount and share columns of the municipal charges table, in table order.
CHARGE_AMOUNTS = (
    "porcentaje_condominio",
    "monto_parque_jardin",
    "monto_serenazgo",
    "monto_residuos_solidos",
    "monto_barrido_calles",
    "descuento_tope_serenazgo",
    "descuento_tope__parque_jardin",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as parquet under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A lazy DataFrame over a parquet table; columns are pruned at the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def register_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register each DataFrame as a session view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return dict(tables)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``tabla`` (name) and ``filas`` (rows, repeats included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def conform_charges(raw: DataFrame) -> DataFrame:
    """The municipal charges cast once at the boundary.

    ``cod_contribuyente`` and ``distrito`` stay as stored; ``periodo_texto``
    keeps the stored period text and ``periodo`` is its integer reading
    (NULL when the text is not a number); amounts and shares become doubles.
    The stored types are not known in advance, so text amounts are accepted.
    """
    amounts = [F.col(c).try_cast("double").alias(c) for c in CHARGE_AMOUNTS]
    return raw.select(
        F.col("cod_contribuyente").cast("string").alias("cod_contribuyente"),
        F.col("distrito").cast("string").alias("distrito"),
        period_year("periodo").alias("periodo"),
        F.col("periodo").cast("string").alias("periodo_texto"),
        *amounts,
    )
