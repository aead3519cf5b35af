"""Column enrichment of applications: text, numeric, date and nested features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.functions.columns import classify, rnd
from padron.operators.ranking import with_value_ranks
from padron.operators.selection import with_tiles


def programme_text_features(p: DataFrame, min_length: int = 10) -> DataFrame:
    """Case, length, prefix, location and abbreviation features of names.

    Lengths count Unicode code points (a decomposed accent is its own point);
    the abbreviation replaces the exact text 'INGENIERÍA' (precomposed) only.
    """
    rows = p.where(F.length("escuela") > min_length)
    return rows.select(
        "uuid",
        "escuela",
        F.upper("escuela").alias("escuela_mayuscula"),
        F.lower("departamento").alias("departamento_minuscula"),
        F.length("escuela").alias("longitud_carrera"),
        F.substring("uuid", 1, 4).alias("prefijo_uuid"),
        F.concat(F.col("departamento"), F.lit(" - "), F.col("escuela")).alias("ubicacion_carrera"),
        classify([(F.col("sexo") == "MASCULINO", "M"), (F.col("sexo") == "FEMENINO", "F")], "N/A").alias("sexo_abrev"),
        F.replace(F.col("escuela"), F.lit("INGENIERÍA"), F.lit("ING.")).alias("carrera_abrev"),
    )


def fee_age_numeric_features(p: DataFrame) -> DataFrame:
    """Scaled, root, power, log and exp features with global quartile and age percentile.

    The quartile (ties by uuid, then edad) comes from comparing each row with the
    three rows where quartiles begin, and the percent rank of age from a table of
    counts; the rows themselves are neither sorted nor shuffled.
    """
    base = p.where((F.col("pago") > 0) & F.col("edad").isNotNull()).select("uuid", "edad", "pago")
    rows = with_tiles(base, ["pago", "uuid", "edad"], 4, "cuartil_pago")
    rows = with_value_ranks(rows, "edad", names={"percent_rank": "percentil_edad"}, stats_from=base)
    return rows.select(
        "uuid",
        "edad",
        "pago",
        rnd(F.col("pago") / 10.0, 2).alias("pago_decenas"),
        F.sqrt("pago").alias("raiz_pago"),
        F.pow(F.col("edad"), 2).alias("edad_cuadrado"),
        F.abs(F.col("edad") - 20).alias("diferencia_edad_20"),
        F.ln(F.col("pago") + 1).alias("log_pago"),
        F.exp(F.col("edad") / 100.0).alias("exp_edad"),
        "cuartil_pago",
        "percentil_edad",
    )


def application_date_features(p: DataFrame, as_of: dt.datetime | Column | None = None) -> DataFrame:
    """Birth year estimate, application date and years since, as of a time.

    ``as_of`` defaults to the query's start time (one value for all rows); its
    date is taken in the session time zone.
    """
    if as_of is None:
        now = F.current_timestamp()
    elif isinstance(as_of, Column):
        now = as_of.cast("timestamp")
    else:
        now = F.lit(as_of).cast("timestamp")
    today = F.to_date(now)
    year = F.col("annio_postulacion")
    birth = (year - F.col("edad")).cast("int")
    decade = classify([(birth >= 2000, "2000s"), (birth >= 1990, "1990s"), (birth >= 1980, "1980s")], "Anterior")
    return p.where(F.col("edad").isNotNull()).select(
        "uuid",
        "annio_postulacion",
        "edad",
        birth.alias("anio_nacimiento_estimado"),
        today.alias("fecha_actual"),
        now.alias("timestamp_actual"),
        F.try_to_date(F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-01-01")), "yyyy-MM-dd").alias("fecha_postulacion"),
        F.year(today).alias("anio_actual"),
        (F.year(today) - year).cast("int").alias("anios_desde_postulacion"),
        F.date_format(today, "dd/MM/yyyy").alias("fecha_formateada"),
        decade.alias("decada_nacimiento"),
    )


def nested_applicant_records(p: DataFrame) -> DataFrame:
    """Array, struct, map, JSON, hash and MD5 forms of each application with a fee."""
    return p.where(F.col("pago").isNotNull()).select(
        "uuid",
        "departamento",
        "escuela",
        "modalidad",
        "sexo",
        "pago",
        F.array("departamento", "escuela").alias("ubicacion_array"),
        F.struct(
            F.col("sexo").alias("genero"), F.col("edad").alias("años"), F.col("modalidad").alias("tipo_ingreso")
        ).alias("perfil_estudiante"),
        F.create_map(
            F.lit("departamento"), F.col("departamento"),
            F.lit("carrera"), F.col("escuela"),
            F.lit("pago"), F.col("pago").cast("string"),
        ).alias("datos_mapa"),
        F.to_json(
            F.struct(F.col("uuid").alias("id"), F.col("escuela").alias("career"), F.col("pago").alias("payment"))
        ).alias("datos_json"),
        F.hash("uuid", "escuela").alias("hash_unico"),
        F.md5(F.concat("uuid", "departamento")).alias("md5_identificador"),
        F.col("pago").cast("double").alias("pago_double"),
        F.coalesce(F.col("pago"), F.lit(0)).alias("pago_sin_null"),
    )
